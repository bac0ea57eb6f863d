-- uses: non_match_review_list, standing_records
WITH citing AS (
    SELECT * FROM (SELECT unnest(source_ids) AS source_id, bib_id FROM standing_records
                   UNION SELECT source_id, bib_id FROM agency_trials)
    WHERE bib_id IS NOT NULL),
best AS (
    SELECT source_id, target_id AS candidate_target, count(DISTINCT bib_id) AS n_votes,
           count(DISTINCT (title, publisher)) FILTER (title <> '') AS n_editions
    FROM agency_trials LEFT JOIN standing_records USING (bib_id)
    WHERE target_id IS NOT NULL AND bib_id IS NOT NULL GROUP BY source_id, target_id
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY n_votes DESC, target_id) = 1)
SELECT n.seq, source_id, source_heading, bib_id, title, publisher,
       count(bib_id) OVER (PARTITION BY n.seq) AS n_bibs, candidate_target,
       coalesce(n_votes, 0) AS n_votes, coalesce(n_editions, 0) AS n_editions,
       CASE WHEN bib_id IS NULL THEN 'uncited' WHEN candidate_target IS NULL THEN 'no_candidate'
            WHEN n_editions > 1 THEN 'corroborated' ELSE 'suggested' END AS finding
FROM non_match_review_list n LEFT JOIN citing USING (source_id) LEFT JOIN best USING (source_id)
LEFT JOIN standing_records USING (bib_id)
