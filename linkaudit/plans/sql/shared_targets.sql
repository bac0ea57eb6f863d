WITH pairs AS (
    SELECT * FROM decisions
    WHERE source_id IS NOT NULL AND target_id IS NOT NULL AND n_candidates IS DISTINCT FROM '0'
    QUALIFY row_number() OVER (PARTITION BY target_id, source_id ORDER BY seq) = 1)
SELECT target_id, source_id, source_heading,
       count(*) OVER (PARTITION BY target_id) AS n_sources,
       first_value(source_id) OVER (PARTITION BY target_id ORDER BY seq) AS first_source_id
FROM pairs QUALIFY n_sources > 1
