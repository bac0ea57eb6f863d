SELECT report_file, (row_number() OVER (PARTITION BY report_file ORDER BY seq))::INTEGER AS row_no,
       seq, source_id, target_id, source_heading, target_heading
FROM decisions WHERE decision = 'auto' AND target_repo = 'registry'
QUALIFY row_no <= 5
