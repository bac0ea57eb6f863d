-- uses: provider_claims
WITH RECURSIVE claims AS (
    FROM provider_claims QUALIFY count(DISTINCT provider) OVER (PARTITION BY source_id) > 1),
weights AS (
    SELECT 0 AS iteration, provider, count(*) AS n_claims, 1::DOUBLE AS weight
    FROM claims GROUP BY provider
    UNION ALL
    SELECT iteration + 1, provider, count(*), avg(support)
    FROM (SELECT iteration, provider,
                 sum(weight) OVER (PARTITION BY source_id, target_id)
                     / sum(weight) OVER (PARTITION BY source_id) AS support
          FROM claims JOIN weights USING (provider) WHERE iteration < 10)
    GROUP BY iteration, provider)
SELECT provider, n_claims, weight FROM weights WHERE iteration = 10
