-- uses: export_manual
SELECT partner_key, target_id, link_type FROM export_manual
