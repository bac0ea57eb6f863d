-- uses: report_instances
SELECT instance, n_candidates IS DISTINCT FROM '0' AS is_match, decision, count(*) AS n_rows
FROM decisions JOIN report_instances USING (report_file)
WHERE decision IS NOT NULL
GROUP BY ALL
