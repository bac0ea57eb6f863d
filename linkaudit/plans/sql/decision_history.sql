-- uses: standing_rows
WITH marked AS (
    SELECT *, lag(seq) OVER history IS NULL
              OR lag(target_id) OVER history IS DISTINCT FROM target_id
              OR lag(decision) OVER history IS DISTINCT FROM decision AS starts
    FROM standing_rows WINDOW history AS (PARTITION BY source_id ORDER BY exported_at)),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY source_id ORDER BY exported_at) AS number
    FROM marked)
SELECT source_id, number::INTEGER AS version_no, target_id, decision,
       min(exported_at) AS valid_from,
       lead(min(exported_at)) OVER (PARTITION BY source_id ORDER BY number) AS valid_to,
       count(*) AS n_exports
FROM numbered GROUP BY source_id, number, target_id, decision
