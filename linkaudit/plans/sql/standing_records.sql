SELECT bib_id, title, publisher, source_ids FROM bibliographic_records WHERE bib_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bib_id ORDER BY seq) = 1
