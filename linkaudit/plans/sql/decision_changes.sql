-- uses: decision_ledger_upsert
SELECT source_id,
       CASE WHEN o.seq IS NULL THEN 'added' WHEN n.seq IS NULL THEN 'removed'
            WHEN o.target_id IS NULL AND n.target_id IS NOT NULL THEN 'linked'
            WHEN n.target_id IS NULL AND o.target_id IS NOT NULL THEN 'unlinked'
            WHEN o.target_id <> n.target_id THEN 'relinked'
            WHEN o.decision IS DISTINCT FROM n.decision THEN 'redecided' END AS change_kind,
       o.target_id AS old_target, n.target_id AS new_target,
       o.decision AS old_decision, n.decision AS new_decision
FROM decision_ledger_upsert o
FULL JOIN (SELECT * FROM decisions WHERE source_id IS NOT NULL
           QUALIFY seq = max(seq) OVER (PARTITION BY source_id)) n USING (source_id)
WHERE change_kind IS NOT NULL
