SELECT * FROM decisions
WHERE decision = 'auto' AND target_repo = 'registry'
  AND source_heading <> '' AND target_heading <> ''
