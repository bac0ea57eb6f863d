-- uses: partner_truth, report_entries
SELECT source_id,
       CASE WHEN state = 'pending' THEN 'missed_match'
            WHEN state = 'auto_no_match' THEN 'false_no_match'
            WHEN t.target_id IS NULL AND r.target_id IS NULL THEN 'both_null'
            WHEN t.target_id = r.target_id THEN 'agree' ELSE 'diverge' END AS outcome,
       t.seq AS truth_seq, r.seq AS decision_seq,
       t.target_id AS provider_target, r.target_id AS matcher_target, target_heading, main_form
FROM partner_truth t JOIN report_entries r USING (source_id)
WHERE state <> 'non_auto'
