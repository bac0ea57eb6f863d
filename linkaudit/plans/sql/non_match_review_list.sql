SELECT seq, report_file, source_id, source_heading, decision, reviewer
FROM decisions WHERE n_candidates = '0' AND decision IS DISTINCT FROM 'auto'
