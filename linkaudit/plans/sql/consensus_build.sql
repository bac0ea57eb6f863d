-- uses: auto_matches, agency_truth_merged
SELECT d.seq AS decision_seq, source_id, d.target_id, target_heading,
       truth_set, candidate_name, candidate_forename
FROM auto_matches d JOIN agency_truth_merged t USING (source_id)
WHERE d.target_id IS NOT DISTINCT FROM t.target_id
