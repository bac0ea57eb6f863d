-- uses: crosswalk_keys
SELECT p.seq, c.partner_key, c.source_id, p.target_id, c.main_form
FROM (SELECT * FROM partner_links
      QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY seq) = 1) p
JOIN crosswalk_keys c ON c.partner_key = regexp_extract(p.partner_id, '[0-9]+')
