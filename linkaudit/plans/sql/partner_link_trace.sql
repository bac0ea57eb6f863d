-- uses: crosswalk_keys
WITH links AS (
    SELECT seq, partner_id, nullif(regexp_extract(partner_id, '[0-9]+'), '') AS partner_key,
           row_number() OVER (PARTITION BY partner_id ORDER BY seq) AS occurrence
    FROM partner_links),
counted AS (
    SELECT *, (SELECT count(*) FROM crosswalk_keys c WHERE c.partner_key = l.partner_key) AS n
    FROM links l)
SELECT seq, partner_id, partner_key, n AS n_crosswalk,
       CASE WHEN partner_key IS NULL THEN 'no_key' WHEN occurrence > 1 THEN 'duplicate'
            WHEN n = 0 THEN 'not_in_crosswalk' WHEN n = 1 THEN 'translated'
            ELSE 'multiplied' END AS fate
FROM counted
