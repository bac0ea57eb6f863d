-- uses: auto_matches, clean_reviews, partner_truth, agency_rows
SELECT *, count(*) AS n_rows FROM (
    SELECT 'matcher' AS provider, source_id, target_id FROM auto_matches
    UNION ALL
    SELECT 'reviewer', source_id, target_id FROM clean_reviews
    WHERE review_kind = 'match' AND decision IS DISTINCT FROM 'auto'
    UNION ALL SELECT 'partner', source_id, target_id FROM partner_truth
    UNION ALL SELECT 'agency', source_id, target_id FROM agency_rows WHERE set_name = 'sure'
    UNION ALL SELECT 'trials', source_id, target_id FROM agency_trials)
WHERE source_id <> '' AND target_id <> ''
GROUP BY ALL
