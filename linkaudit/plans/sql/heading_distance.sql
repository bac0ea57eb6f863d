-- uses: comparable_links, one_byte_codes
WITH terms AS (
    SELECT seq, regexp_replace(regexp_replace(COLUMNS('(.*)_heading'), '[-0-9,.?()]', '', 'g'),
                               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS '\1_term'
    FROM comparable_links),
measured AS (
    SELECT *, array_to_string(list_distinct(split(source_term || target_term, '')), '') AS letters,
           levenshtein(translate(nullif(source_term, ''), letters, codes),
                       translate(nullif(target_term, ''), letters, codes))::INTEGER AS edits
    FROM terms, one_byte_codes)
SELECT seq, source_term, target_term, edits, edits / length(source_term) AS distance,
       distance <= 0.15 AS passed
FROM measured
