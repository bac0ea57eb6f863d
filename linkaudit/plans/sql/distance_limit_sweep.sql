-- uses: heading_distance, agency_targets
WITH judged AS (
    SELECT edits, length(source_term) AS size, target_id IS DISTINCT FROM agency_target AS wrong
    FROM heading_distance JOIN decisions USING (seq) JOIN agency_targets USING (source_id)
    WHERE edits IS NOT NULL)
SELECT pct::INTEGER AS limit_pct, count(*) FILTER (100 * edits > pct * size) AS n_flagged,
       count(*) FILTER (wrong AND 100 * edits > pct * size) AS n_caught,
       count(*) FILTER (wrong AND 100 * edits <= pct * size) AS n_missed,
       n_caught / nullif(n_flagged, 0) AS flag_precision,
       n_caught / nullif(n_caught + n_missed, 0) AS flag_recall
FROM range(101) limits(pct) LEFT JOIN judged ON true
GROUP BY pct
