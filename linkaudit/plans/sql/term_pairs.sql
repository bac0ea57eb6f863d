-- Every term of a link's local record beside every registry term of the same role.
-- uses: comparable_links, local_body_terms, registry_body_terms, one_byte_codes
WITH pairs AS (
    SELECT seq, l.role, l.role IN ('number', 'year') AS is_number,
           if(is_number, l.term, split_part(l.term, ',', 1)) AS ours,
           if(is_number, r.term, split_part(r.term, ',', 1)) AS theirs
    FROM comparable_links d JOIN local_body_terms l USING (source_id)
    JOIN registry_body_terms r ON r.target_id = d.target_id AND r.role = l.role),
stripped AS (
    SELECT seq, role, regexp_replace(COLUMNS('(ours|theirs)'),
                                     '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS '\1'
    FROM pairs)
SELECT seq, role, array_to_string(list_distinct(split(ours || theirs, '')), '') AS letters,
       levenshtein(translate(ours, letters, codes), translate(theirs, letters, codes))
           / length(ours) AS distance,
       regexp_full_match(ours, '[0-9]+') AND regexp_full_match(theirs, '[0-9]+')
           AND ltrim(ours, '0') = ltrim(theirs, '0') AS is_equal
FROM stripped, one_byte_codes WHERE ours <> ''
