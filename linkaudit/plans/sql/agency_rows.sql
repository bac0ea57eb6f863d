SELECT *, nullif(regexp_extract(raw_key, '[0-9]{18}'), '') AS source_id FROM agency_links
