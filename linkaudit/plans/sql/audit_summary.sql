-- uses: clean_reviews, audit_against_matcher, audit_against_consensus
WITH counts AS (
    SELECT yardstick,
           (SELECT count(*) FROM clean_reviews WHERE review_kind = 'match') AS n_review_match,
           (SELECT count(*) FROM clean_reviews WHERE review_kind = 'no_match') AS n_review_no_match,
           count(*) FILTER (finding = 'confirmed') AS n_confirmed,
           count(*) FILTER (finding = 'contradicted') AS n_contradicted,
           count(*) FILTER (finding = 'contested_no_match') AS n_contested
    FROM (SELECT 'matcher' AS yardstick, finding FROM audit_against_matcher
          UNION ALL SELECT 'consensus', finding FROM audit_against_consensus
          UNION ALL SELECT unnest(['matcher', 'consensus']), NULL)
    GROUP BY yardstick)
SELECT *,
       round_even(1000 * n_confirmed / nullif(n_confirmed + n_contradicted, 0), 0) / 10
           AS confirmed_pct,
       round_even(1000 * n_contradicted / nullif(n_confirmed + n_contradicted, 0), 0) / 10
           AS contradicted_pct,
       round_even(1000 * n_contested / nullif(n_review_no_match, 0), 0) / 10 AS contested_pct
FROM counts
