-- uses: trial_pairs, report_entries
SELECT t.source_id,
       CASE WHEN state IS NULL THEN 'leftover'
            WHEN state = 'pending' THEN 'missed_match'
            WHEN state = 'non_auto' THEN 'ignored'
            WHEN state = 'auto_no_match' THEN 'false_no_match'
            WHEN t.target_id IS NULL AND r.target_id IS NULL THEN 'both_null'
            WHEN t.target_id = r.target_id THEN 'agree' ELSE 'diverge' END AS outcome,
       t.seq AS truth_seq, r.seq AS decision_seq,
       t.target_id AS provider_target, r.target_id AS matcher_target,
       instance, r.source_heading, target_heading, candidate_name
FROM trial_pairs t LEFT JOIN report_entries r ON r.source_id = t.source_id
