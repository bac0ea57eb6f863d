-- uses: report_instances
SELECT make_timestamp(epoch_us(exported_at))::DATE AS export_day, instance,
       CASE WHEN decision IS DISTINCT FROM 'auto' THEN 'non_auto'
            WHEN n_candidates = '0' THEN 'auto_no_match' ELSE 'auto_match' END AS state,
       count(*) AS n_rows
FROM (SELECT DISTINCT * EXCLUDE (seq) FROM past_decisions)
JOIN report_instances USING (report_file)
GROUP BY ALL
