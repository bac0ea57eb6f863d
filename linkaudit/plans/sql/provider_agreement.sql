-- uses: provider_claims
WITH providers AS (SELECT unnest(['agency', 'matcher', 'partner', 'reviewer', 'trials']) AS name),
shared AS (
    SELECT a.provider AS one, b.provider AS another, bool_or(a.target_id = b.target_id) AS agree
    FROM provider_claims a JOIN provider_claims b USING (source_id) GROUP BY 1, 2, source_id)
SELECT p.name AS provider_a, q.name AS provider_b, count(agree) AS n_shared,
       count(*) FILTER (agree) AS n_agree, n_agree / nullif(n_shared, 0) AS agree_rate
FROM providers p JOIN providers q ON p.name < q.name
LEFT JOIN shared ON one = p.name AND another = q.name
GROUP BY 1, 2
