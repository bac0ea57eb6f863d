-- uses: agency_truth_merged
SELECT source_id, target_id AS agency_target FROM agency_truth_merged WHERE target_id IS NOT NULL
