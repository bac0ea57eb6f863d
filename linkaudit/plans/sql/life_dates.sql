-- The first life dates in every text that may hold some. `digits` has birth and death as eight
-- places, with null wherever a digit is unknown.
-- uses: local_person_fields
WITH found AS (
    SELECT text, regexp_extract(text, '(?:ca\.|fl\.)?([0-9.]{4}|\?)-?([0-9.]{4}|\?)?',
                                ['birth', 'death']) AS years
    FROM (SELECT source_heading AS text FROM decisions UNION SELECT target_heading FROM decisions
          UNION SELECT f100d FROM local_person_fields UNION SELECT f100d FROM registry_records))
SELECT text, years.birth AS birth, coalesce(years.death, '') AS death,
       list_transform(split(rpad(birth, 4, '.') || rpad(death, 4, '.'), ''),
                      lambda place: if(place BETWEEN '0' AND '9', place, NULL)) AS digits
FROM found WHERE years.birth <> ''
