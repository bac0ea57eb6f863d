-- uses: decision_states, heading_distance, life_dates
WITH compared AS (
    SELECT seq, coalesce(true IN [s.digits[i] <> t.digits[i] FOR i IN range(1, 9)], false) AS clash
    FROM decisions
    JOIN life_dates s ON s.text = source_heading JOIN life_dates t ON t.text = target_heading)
SELECT seq, source_id, target_id,
       CASE WHEN NOT in_scope THEN NULL
            WHEN h.seq IS NULL THEN 'error_missing_heading'
            WHEN NOT clash THEN 'ok_dates'
            WHEN passed THEN 'ok_heading' WHEN NOT passed THEN 'review_heading'
            WHEN clash THEN 'review_dates' END AS verdict,
       if(verdict IN ('ok_heading', 'review_heading'), h.distance, NULL) AS distance
FROM decision_states LEFT JOIN heading_distance h USING (seq) LEFT JOIN compared USING (seq)
