-- uses: report_instances
SELECT instance,
       count(*) FILTER (is_match AND decision = 'auto') AS match_auto,
       count(*) FILTER (is_match AND decision = 'manuel') AS match_manual,
       count(*) FILTER (is_match AND decision NOT IN ('auto', 'manuel')) AS match_other,
       count(*) FILTER (NOT is_match AND decision = 'auto') AS no_match_auto,
       count(*) FILTER (NOT is_match AND decision = 'manuel') AS no_match_manual,
       count(*) FILTER (NOT is_match AND decision NOT IN ('auto', 'manuel')) AS no_match_other,
       nullif(count(*) FILTER (is_match IS NULL), 0) AS n_pending
FROM (SELECT report_file, n_candidates IS DISTINCT FROM '0' AS is_match, decision FROM decisions
      UNION ALL SELECT report_file, NULL, NULL FROM undecided)
JOIN report_instances USING (report_file)
GROUP BY instance
