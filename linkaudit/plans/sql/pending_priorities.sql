-- uses: report_instances
SELECT instance,
       (row_number() OVER (PARTITION BY instance ORDER BY n_bibs DESC, source_id))::INTEGER
           AS priority,
       source_id, n_bibs
FROM (SELECT instance, source_id, count(DISTINCT bib_id) AS n_bibs
      FROM undecided JOIN report_instances USING (report_file)
      LEFT JOIN agency_trials USING (source_id)
      WHERE source_id IS NOT NULL GROUP BY ALL)
QUALIFY priority <= 100
