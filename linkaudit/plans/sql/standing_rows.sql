SELECT * FROM past_decisions WHERE source_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_id, exported_at ORDER BY seq DESC) = 1
