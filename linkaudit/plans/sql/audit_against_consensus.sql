-- uses: clean_reviews, consensus_build
SELECT r.seq AS review_seq, decision_seq, source_id,
       CASE WHEN review_kind = 'no_match' THEN 'contested_no_match'
            WHEN r.target_id = c.target_id THEN 'confirmed' ELSE 'contradicted' END AS finding,
       r.target_id AS review_target, c.target_id AS consensus_target, source_heading,
       c.target_heading AS consensus_heading, r.target_heading AS review_heading,
       decision, reviewer
FROM clean_reviews r JOIN consensus_build c USING (source_id)
