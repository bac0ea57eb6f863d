SELECT * FROM (
    SELECT source_id, count(*) AS n_rows, count(DISTINCT report_file) AS n_reports,
           count(DISTINCT target_id) + max((target_id IS NULL)::INTEGER) AS n_answers,
           (SELECT count(*) FROM undecided u WHERE u.source_id = d.source_id) AS n_pending
    FROM decisions d WHERE source_id IS NOT NULL GROUP BY source_id)
WHERE n_answers > 1 OR n_pending > 0
