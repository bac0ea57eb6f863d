SELECT *, nullif(regexp_extract(coalesce(partner_id, partner_id_alt), '[0-9]+'), '') AS partner_key
FROM crosswalk
