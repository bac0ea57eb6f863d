-- uses: agency_rows, report_entries
SELECT t.source_id,
       CASE WHEN set_name = 'negative' THEN
                CASE state WHEN 'pending' THEN 'missed_no_match'
                           WHEN 'auto_no_match' THEN 'agree_no_match'
                           WHEN 'auto_match' THEN 'false_match' ELSE 'unscored' END
            WHEN state IS NULL THEN 'leftover'
            WHEN state = 'pending' THEN 'missed_match'
            WHEN state = 'non_auto' THEN 'ignored'
            WHEN state = 'auto_no_match' THEN 'false_no_match'
            WHEN t.target_id IS NULL AND r.target_id IS NULL THEN 'both_null'
            WHEN t.target_id = r.target_id THEN 'agree' ELSE 'diverge' END AS outcome,
       t.seq AS truth_seq, r.seq AS decision_seq,
       if(set_name = 'sure', t.target_id, NULL) AS provider_target, r.target_id AS matcher_target,
       target_heading, candidate_name, candidate_forename
FROM agency_rows t LEFT JOIN report_entries r ON r.source_id = t.source_id
WHERE set_name IN ('sure', 'negative')
