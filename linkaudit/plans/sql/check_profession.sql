-- uses: person_links, one_byte_codes
WITH terms AS (
    SELECT seq, source.f100c AS ours, target.f100c AS theirs,
           array_to_string(list_distinct(split(ours || theirs, '')), '') AS letters
    FROM person_links WHERE source.f100c <> '' AND target.f100c <> '')
SELECT seq, ours AS source_profession, theirs AS target_profession,
       levenshtein(translate(ours, letters, codes), translate(theirs, letters, codes))
           / length(ours) AS distance,
       distance <= 0.15 AS passed
FROM terms, one_byte_codes
