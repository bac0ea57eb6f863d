-- uses: person_links, heading_distance, one_byte_codes
WITH terms AS (
    SELECT seq, coalesce(nullif(source.f100a, ''), source_term) AS ours,
           coalesce(nullif(target.f100a, ''), target_term) AS theirs,
           array_to_string(list_distinct(split(ours || theirs, '')), '') AS letters
    FROM person_links JOIN heading_distance USING (seq))
SELECT seq, ours AS source_term, theirs AS target_term,
       levenshtein(translate(nullif(ours, ''), letters, codes),
                   translate(nullif(theirs, ''), letters, codes)) / length(ours) AS distance,
       distance <= 0.15 AS passed
FROM terms, one_byte_codes
