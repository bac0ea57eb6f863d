SELECT source_id, seq, exported_at,
       min(exported_at) OVER (PARTITION BY source_id) AS first_exported_at,
       report_file, target_id, n_candidates, decision, reviewer
FROM past_decisions WHERE source_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY exported_at DESC, seq DESC) = 1
