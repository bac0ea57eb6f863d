-- uses: clean_reviews, auto_matches
SELECT r.seq AS review_seq, d.seq AS decision_seq, source_id,
       CASE WHEN review_kind = 'no_match' THEN 'contested_no_match'
            WHEN r.target_id = d.target_id THEN 'confirmed' ELSE 'contradicted' END AS finding,
       r.target_id AS review_target, d.target_id AS matcher_target, d.source_heading,
       d.target_heading AS matcher_heading, r.target_heading AS review_heading,
       r.decision, r.reviewer
FROM clean_reviews r JOIN auto_matches d USING (source_id)
