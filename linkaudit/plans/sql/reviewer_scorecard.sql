-- uses: clean_reviews, audit_against_consensus
SELECT r.reviewer, count(DISTINCT seq) AS n_reviews,
       count(DISTINCT seq) FILTER (finding = 'confirmed') AS n_confirmed,
       count(DISTINCT seq) FILTER (finding = 'contradicted') AS n_contradicted,
       count(DISTINCT seq) FILTER (finding = 'contested_no_match') AS n_contested,
       (n_contradicted + n_contested) / nullif(n_confirmed + n_contradicted + n_contested, 0)
           AS dispute_rate
FROM clean_reviews r LEFT JOIN audit_against_consensus ON review_seq = seq
WHERE r.reviewer IS NOT NULL GROUP BY r.reviewer
