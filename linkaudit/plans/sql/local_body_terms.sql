-- uses: local_records_collapsed
WITH meetings AS (SELECT * FROM local_records_collapsed WHERE kind = 'meeting'),
lists(source_id, role, terms) AS (
    SELECT source_id, 'title', regexp_extract_all(subfields, '\$\$a ([^$]+)', 1) FROM meetings
    UNION ALL
    SELECT source_id, 'place', regexp_extract_all(subfields, '\$\$c ([^$^)]+)', 1) FROM meetings
    UNION ALL
    SELECT source_id, 'number', regexp_extract_all(subfields, '\$\$n \(?([0-9]+)', 1) FROM meetings
    UNION ALL
    SELECT source_id, 'year', regexp_extract_all(subfields, '\$\$d \(?([0-9]+)', 1) FROM meetings
    UNION ALL
    SELECT source_id, 'name', regexp_extract_all(subfields, '\$\$a ([^$]+)\$\$b ([^$]+)$', 1)
                              || regexp_extract_all(subfields, '\$\$a ([^$]+)\$\$b ([^$]+)$', 2)
    FROM local_records_collapsed WHERE kind = 'corporate')
SELECT source_id, role, generate_subscripts(terms, 1)::INTEGER AS term_no, unnest(terms) AS term
FROM lists
