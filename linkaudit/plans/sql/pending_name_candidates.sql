-- All pairs are tried. A code point has at most four bytes, which makes the first filter safe.
-- uses: local_person_fields, registry_persons, one_byte_codes
WITH pairs AS MATERIALIZED (
    SELECT source_id, target_id, l.f100a AS source_name, r.f100a AS target_name,
           array_to_string(list_distinct(split(l.f100a || r.f100a, '')), '') AS letters
    FROM (FROM local_person_fields SEMI JOIN undecided USING (source_id)) l, registry_persons r
    WHERE l.f100a <> '' AND r.f100a <> ''
      AND levenshtein(l.f100a, r.f100a) <= 4 * floor(0.15 * length(l.f100a)))
SELECT source_id, target_id, source_name, target_name,
       levenshtein(translate(source_name, letters, codes), translate(target_name, letters, codes))
           / length(source_name) AS distance
FROM pairs, one_byte_codes WHERE distance <= 0.15
