-- uses: crosswalk_keys
SELECT report_file, partner_key, target_id, '' AS link_type
FROM decisions JOIN crosswalk_keys USING (source_id) WHERE decision = 'manuel'
