-- All pairs are tried. A code point has at most four bytes, which makes the first filter safe.
-- uses: local_person_fields, life_dates, one_byte_codes
WITH persons AS (FROM local_person_fields LEFT JOIN life_dates ON text = f100d WHERE f100a <> ''),
pairs AS MATERIALIZED (
    SELECT a, b, greatest(length(a.f100a), length(b.f100a)) AS size,
           array_to_string(list_distinct(split(a.f100a || b.f100a, '')), '') AS letters
    FROM persons a JOIN persons b ON a.source_id < b.source_id
    WHERE levenshtein(a.f100a, b.f100a) <= 4 * floor(0.15 * size))
SELECT a.source_id AS source_a, b.source_id AS source_b,
       levenshtein(translate(a.f100a, letters, codes), translate(b.f100a, letters, codes))
           / size AS distance
FROM pairs, one_byte_codes
WHERE distance <= 0.15 AND (true IN [a.digits[i] <> b.digits[i] FOR i IN range(1, 9)]) IS NOT TRUE
