-- uses: trusted_rows, report_entries
SELECT provider,
       CASE state WHEN 'pending' THEN 'missed' WHEN 'auto_no_match' THEN 'false_non_matches'
                  ELSE 'divergences' END AS exception,
       source_id,
       CASE WHEN state = 'pending' THEN if(is_link, 'missed_match', 'missed_no_match')
            WHEN state = 'auto_no_match' THEN 'false_no_match'
            WHEN NOT is_link THEN 'false_match'
            WHEN t.target_id IS NULL AND r.target_id IS NULL THEN 'both_null'
            ELSE 'diverge' END AS outcome,
       t.seq AS truth_seq, r.seq AS decision_seq,
       t.target_id AS provider_target, r.target_id AS matcher_target,
       instance, source_heading, target_heading
FROM trusted_rows t JOIN report_entries r USING (source_id)
WHERE state = 'pending' OR (state = 'auto_no_match' AND is_link)
   OR (state = 'auto_match' AND (t.target_id = r.target_id) IS NOT TRUE)
