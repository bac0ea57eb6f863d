-- uses: export_manual, decision_ledger_upsert, crosswalk_keys
WITH current_pairs AS (SELECT partner_key, target_id FROM export_manual),
archived_pairs AS (
    SELECT partner_key, target_id
    FROM decision_ledger_upsert JOIN crosswalk_keys USING (source_id) WHERE decision = 'manuel')
SELECT * FROM (
    SELECT *, 'add' AS change_kind FROM (FROM current_pairs EXCEPT FROM archived_pairs)
    UNION ALL SELECT *, 'withdraw' FROM (FROM archived_pairs EXCEPT FROM current_pairs))
WHERE partner_key IS NOT NULL
