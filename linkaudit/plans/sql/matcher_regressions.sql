-- uses: agency_targets
WITH earliest AS (
    SELECT * FROM past_decisions WHERE decision = 'auto'
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY exported_at, seq DESC) = 1),
latest AS (
    SELECT * FROM decisions WHERE decision = 'auto'
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY seq DESC) = 1)
SELECT CASE WHEN o.seq IS NULL THEN 'absent' WHEN o.n_candidates = '0' THEN 'no_match'
            WHEN o.target_id = agency_target THEN 'right' ELSE 'wrong' END AS old_grade,
       CASE WHEN n.seq IS NULL THEN 'absent' WHEN n.n_candidates = '0' THEN 'no_match'
            WHEN n.target_id = agency_target THEN 'right' ELSE 'wrong' END AS new_grade,
       count(*) AS n_sources
FROM agency_targets LEFT JOIN earliest o USING (source_id) LEFT JOIN latest n USING (source_id)
GROUP BY ALL
