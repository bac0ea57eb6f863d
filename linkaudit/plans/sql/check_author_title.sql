-- uses: comparable_links, registry_persons
SELECT d.seq, d.target_id, r.seq AS response_seq, status,
       CASE WHEN r.seq IS NULL THEN NULL
            WHEN status IS DISTINCT FROM 200 THEN 'error_lookup'
            WHEN '240' IN json_extract_string(try_cast(body AS JSON), '$.record.datafield[*].tag')
                THEN 'author_title_target' END AS finding
FROM comparable_links d ANTI JOIN registry_persons p ON p.target_id = d.target_id
LEFT JOIN (SELECT * FROM registry_responses
           QUALIFY row_number() OVER (PARTITION BY target_id
                                      ORDER BY fetched_at DESC, seq DESC) = 1) r
    ON r.target_id = d.target_id
