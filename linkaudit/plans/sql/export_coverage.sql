-- uses: export_manual
SELECT report_file, count(*) FILTER (decision = 'manuel') AS n_manual,
       (SELECT count(*) FROM export_manual e WHERE e.report_file = d.report_file) AS n_exported
FROM decisions d GROUP BY report_file
