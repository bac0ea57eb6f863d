-- uses: benchmark_agency, report_instances
SELECT CASE grouping(instance, band) WHEN 0 THEN 'instance_band' WHEN 1 THEN 'instance'
                                     WHEN 2 THEN 'band' ELSE 'total' END AS grain,
       instance, band, count(*) AS n_overlap,
       count(*) FILTER (outcome <> 'diverge') AS n_agree,
       count(*) FILTER (outcome <> 'agree') AS n_diverge,
       n_agree / n_overlap AS agree_rate
FROM (SELECT outcome, instance, if(n_candidates = '1', 'single', 'other') AS band
      FROM benchmark_agency
      JOIN decisions ON seq = decision_seq JOIN report_instances USING (report_file)
      WHERE outcome IN ('agree', 'diverge', 'both_null'))
GROUP BY CUBE (instance, band) HAVING count(*) > 0
