-- uses: agency_rows
SELECT * FROM (
    SELECT source_id, 'sure' AS truth_set, seq, target_id, candidate_name, candidate_forename
    FROM agency_rows WHERE set_name = 'sure'
    UNION ALL SELECT source_id, 'trials', seq, target_id, candidate_name, NULL FROM agency_trials)
WHERE source_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY truth_set <> 'sure', seq) = 1
