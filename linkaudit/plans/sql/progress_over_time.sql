-- uses: report_instances
WITH seen AS (
    SELECT DISTINCT coalesce(instance, '') AS name, exported_at, source_id,
           dense_rank() OVER (PARTITION BY instance ORDER BY exported_at) AS number
    FROM past_decisions JOIN report_instances USING (report_file) WHERE source_id IS NOT NULL),
dropped AS (
    SELECT s.name, s.number + 1 AS number, count(*) AS n
    FROM seen s ANTI JOIN seen t
        ON t.name = s.name AND t.source_id = s.source_id AND t.number = s.number + 1
    GROUP BY ALL),
exports AS (
    SELECT name, exported_at, number, count(*) AS n_sources, count(*) FILTER (is_new) AS n_new
    FROM (SELECT *, number = min(number) OVER (PARTITION BY name, source_id) AS is_new FROM seen)
    GROUP BY ALL)
SELECT nullif(name, '') AS instance, exported_at, n_sources, n_new, coalesce(n, 0) AS n_dropped,
       (sum(n_new) OVER (PARTITION BY name ORDER BY number))::BIGINT AS n_ever
FROM exports LEFT JOIN dropped USING (name, number)
