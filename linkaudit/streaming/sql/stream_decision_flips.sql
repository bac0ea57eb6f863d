-- uses: standing_rows
SELECT source_id, count(*) AS n_exports, count(*) FILTER (flipped) AS n_flips,
       max(exported_at) FILTER (flipped) AS last_flip_at,
       last(target_id ORDER BY exported_at) AS current_target
FROM (SELECT *, lag(seq) OVER history IS NOT NULL
                AND lag(target_id) OVER history IS DISTINCT FROM target_id AS flipped
      FROM standing_rows WINDOW history AS (PARTITION BY source_id ORDER BY exported_at))
GROUP BY source_id HAVING n_flips > 0
