-- uses: decision_states, heading_distance, score_meetings, check_corporate_name
SELECT seq, source_id, target_id,
       CASE WHEN NOT in_scope THEN NULL
            WHEN h.seq IS NULL THEN 'error_missing_heading'
            WHEN score > 10 THEN 'ok_meeting'
            WHEN c.passed OR h.passed THEN 'ok_heading'
            WHEN NOT h.passed THEN 'review_heading'
            WHEN score = 0 THEN 'review_meeting'
            WHEN NOT c.passed THEN 'review_heading' END AS verdict,
       CASE WHEN score > 10 THEN NULL WHEN c.passed THEN c.distance
            ELSE coalesce(h.distance, c.distance) END AS distance,
       score
FROM decision_states LEFT JOIN heading_distance h USING (seq)
LEFT JOIN score_meetings USING (seq) LEFT JOIN check_corporate_name c USING (seq)
