-- The links and non-matches of every provider that the benchmark trusts.
-- uses: partner_truth, agency_rows, trial_pairs
SELECT 'partner' AS provider, true AS is_link, seq, source_id, target_id FROM partner_truth
UNION ALL SELECT 'agency', true, seq, source_id, target_id FROM agency_rows WHERE set_name = 'sure'
UNION ALL SELECT 'agency', false, seq, source_id, NULL FROM agency_rows WHERE set_name = 'negative'
UNION ALL SELECT 'trials', true, seq, source_id, target_id FROM trial_pairs
