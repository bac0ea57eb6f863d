-- uses: provider_claims, agency_rows
SELECT source_id, min(target_id) AS target_id, list(provider ORDER BY provider) AS providers
FROM provider_claims SEMI JOIN undecided USING (source_id) ANTI JOIN decisions USING (source_id)
ANTI JOIN (FROM agency_rows WHERE set_name = 'negative') USING (source_id)
WHERE provider IN ('partner', 'agency', 'trials')
GROUP BY source_id HAVING count(DISTINCT target_id) = 1
