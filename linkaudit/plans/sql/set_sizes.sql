-- uses: decision_states, partner_truth, trial_pairs, agency_truth_merged, clean_reviews
SELECT 'auto_match' AS set_name, count(*) AS n_rows FROM decision_states WHERE state = 'auto_match'
UNION ALL SELECT 'auto_no_match', count(*) FROM decision_states WHERE state = 'auto_no_match'
UNION ALL SELECT 'non_auto', count(*) FROM decision_states WHERE state = 'non_auto'
UNION ALL SELECT 'undecided', count(*) FROM undecided
UNION ALL SELECT 'partner_distinct', count(*) FROM (SELECT DISTINCT partner_id FROM partner_links)
UNION ALL SELECT 'partner_truth', count(*) FROM partner_truth
UNION ALL SELECT 'trial_pairs', count(*) FROM trial_pairs
UNION ALL SELECT 'agency_truth_merged', count(*) FROM agency_truth_merged
UNION ALL SELECT 'agency_sure', count(*) FROM agency_links WHERE set_name = 'sure'
UNION ALL SELECT 'agency_negative', count(*) FROM agency_links WHERE set_name = 'negative'
UNION ALL SELECT 'review_match', count(*) FROM clean_reviews WHERE review_kind = 'match'
UNION ALL SELECT 'review_no_match', count(*) FROM clean_reviews WHERE review_kind = 'no_match'
