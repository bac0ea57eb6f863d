-- uses: provider_claims
SELECT *, count(*) OVER (PARTITION BY source_id) AS n_targets,
       count(*) OVER (PARTITION BY source_id, n_votes) > 1 AS tied
FROM (SELECT source_id, target_id, count(*)::INTEGER AS n_votes,
             list(provider ORDER BY provider) AS providers
      FROM provider_claims GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY n_votes DESC, target_id) = 1
    AND n_votes >= 2
