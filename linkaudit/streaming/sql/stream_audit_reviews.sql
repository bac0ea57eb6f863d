-- uses: audit_against_matcher
SELECT review_seq, decision_seq, source_id, finding, review_target, matcher_target, reviewer
FROM audit_against_matcher WHERE finding <> 'confirmed'
