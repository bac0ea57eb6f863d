-- uses: agency_rows, agency_truth_merged, decision_states
SELECT d.seq AS decision_seq, truth_set, t.seq AS truth_seq, source_id,
       CASE WHEN t.target_id IS NULL AND d.target_id IS NULL THEN 'both_null'
            WHEN t.target_id = d.target_id THEN 'agree' ELSE 'diverge' END AS outcome,
       t.target_id AS provider_target, d.target_id AS matcher_target
FROM decision_states d JOIN agency_truth_merged t USING (source_id) WHERE state = 'auto_match'
UNION ALL
SELECT d.seq, set_name, t.seq, source_id,
       if(state = 'auto_match', 'false_match', 'agree_no_match'), NULL, d.target_id
FROM decision_states d JOIN agency_rows t USING (source_id)
WHERE set_name = 'negative' AND state <> 'non_auto'
UNION ALL
SELECT d.seq, set_name, t.seq, source_id, 'false_no_match', t.target_id, d.target_id
FROM decision_states d JOIN agency_rows t USING (source_id)
WHERE set_name = 'sure' AND state = 'auto_no_match'
