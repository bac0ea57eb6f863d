-- uses: report_instances, agency_targets
SELECT *, lag(agree_rate) OVER (PARTITION BY instance ORDER BY exported_at) AS previous_rate
FROM (SELECT instance, exported_at, count(*) AS n_links,
             count(*) FILTER (target_id = agency_target) AS n_agree, n_agree / n_links AS agree_rate
      FROM (SELECT DISTINCT instance, exported_at, source_id, target_id
            FROM past_decisions JOIN report_instances USING (report_file)
            WHERE decision = 'auto' AND n_candidates IS DISTINCT FROM '0')
      JOIN agency_targets USING (source_id)
      GROUP BY instance, exported_at)
