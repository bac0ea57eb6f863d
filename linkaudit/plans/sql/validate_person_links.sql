-- uses: decision_states, check_person_name, check_life_dates, check_profession, check_author_title
SELECT seq, source_id, d.target_id,
       CASE WHEN NOT in_scope THEN NULL
            WHEN n.seq IS NULL THEN 'error_missing_heading'
            WHEN finding IS NOT NULL THEN finding
            WHEN dates_result = 'confirmed' THEN 'ok_dates'
            WHEN n.passed THEN 'ok_heading' WHEN NOT n.passed THEN 'review_heading'
            WHEN dates_result = 'conflict' THEN 'review_dates'
            WHEN p.passed THEN 'ok_profession' WHEN NOT p.passed THEN 'review_profession'
            END AS verdict,
       coalesce(if(dates_result = 'confirmed', NULL, n.distance),
                if(p.passed, NULL, p.distance)) AS distance
FROM decision_states d LEFT JOIN check_person_name n USING (seq)
LEFT JOIN check_life_dates USING (seq) LEFT JOIN check_profession p USING (seq)
LEFT JOIN check_author_title USING (seq)
