-- uses: term_pairs
SELECT seq, min(distance) AS distance, min(distance) <= 0.15 AS passed
FROM term_pairs WHERE role = 'name' GROUP BY seq
