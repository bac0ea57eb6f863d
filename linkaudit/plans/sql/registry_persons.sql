SELECT * FROM registry_records WHERE record_set = 'person' AND target_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY seq) = 1
