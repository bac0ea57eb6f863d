-- uses: local_records_collapsed
SELECT source_id, regexp_replace(COLUMNS('(f100.)'), '[,\pZ\t-\r\x85]+$', '') AS '\1'
FROM (SELECT source_id,
             nullif(regexp_extract(subfields, '\$\$a ([^$]+)', 1), '') AS f100a,
             nullif(regexp_extract(subfields, '\$\$b ([^$]+)', 1), '') AS f100b,
             nullif(regexp_extract(subfields, '\$\$c ([^$]+)', 1), '') AS f100c,
             nullif(regexp_extract(subfields, '\$\$d ([^$]+)', 1), '') AS f100d
      FROM local_records_collapsed WHERE kind = 'person')
