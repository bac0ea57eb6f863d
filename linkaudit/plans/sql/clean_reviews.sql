WITH cleaned AS (
    SELECT * EXCLUDE (source_id, target_id),
           regexp_replace(
               regexp_replace(COLUMNS('(source_id|target_id)'),
                              '[\x{2000}-\x{206F}\x{2E00}-\x{2E7F}\x{3000}-\x{303F}]', '', 'g'),
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS '\1'
    FROM reviews)
SELECT seq, source_id, target_id, if(target_id IS NULL, 'no_match', 'match') AS review_kind,
       decision, reviewer, source_heading, target_heading
FROM cleaned
WHERE target_id <> '"local-auth-file"' OR (target_id IS NULL AND decision IS DISTINCT FROM 'auto')
