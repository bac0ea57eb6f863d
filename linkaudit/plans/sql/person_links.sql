-- uses: comparable_links, local_person_fields, registry_persons
SELECT d.*, l AS source, r AS target
FROM comparable_links d
LEFT JOIN local_person_fields l ON l.source_id = d.source_id
LEFT JOIN registry_persons r ON r.target_id = d.target_id
