-- uses: decision_states
SELECT seq, source_id, target_id, state, instance, source_heading, target_heading
FROM decision_states JOIN (SELECT seq, source_heading, target_heading FROM decisions) USING (seq)
UNION ALL SELECT NULL, source_id, NULL, 'pending', NULL, source_heading, NULL FROM undecided
