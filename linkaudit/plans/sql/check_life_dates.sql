-- uses: person_links, life_dates
WITH sides AS (
    SELECT seq, if(sf.text IS NULL, sh, sf) AS ours, if(tf.text IS NULL, th, tf) AS theirs
    FROM person_links
    LEFT JOIN life_dates sf ON sf.text = source.f100d
    LEFT JOIN life_dates sh ON sh.text = source_heading
    LEFT JOIN life_dates tf ON tf.text = target.f100d
    LEFT JOIN life_dates th ON th.text = target_heading)
SELECT seq, ours.birth AS source_birth, ours.death AS source_death,
       theirs.birth AS target_birth, theirs.death AS target_death,
       CASE WHEN ours.birth IS NULL OR theirs.birth IS NULL THEN NULL
            WHEN true IN [ours.digits[i] <> theirs.digits[i] FOR i IN range(1, 9)] THEN 'conflict'
            ELSE 'confirmed' END AS dates_result
FROM sides
