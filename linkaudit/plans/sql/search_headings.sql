-- uses: crosswalk_keys
SELECT * FROM (
    SELECT 'partner' AS origin, author_heading AS heading,
           nullif(regexp_extract(partner_id, '[0-9]+'), '') AS partner_key, target_id AS record_id
    FROM partner_links
    UNION ALL SELECT 'crosswalk', main_form, partner_key, source_id FROM crosswalk_keys)
WHERE regexp_matches(heading, '(wald|mund|gand), [A-M]')
