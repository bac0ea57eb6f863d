-- uses: comparable_links, local_records_collapsed, term_pairs
SELECT seq,
       count(*) FILTER (role = 'place' AND distance <= 0.15) > 0 AS place_ok,
       count(*) FILTER (role = 'number' AND is_equal) > 0 AS number_ok,
       count(*) FILTER (role = 'year' AND is_equal) > 0 AS year_ok,
       count(*) FILTER (role = 'title' AND distance <= 0.15) > 0 AS title_ok,
       10 * (place_ok::INTEGER + number_ok::INTEGER + year_ok::INTEGER + title_ok::INTEGER) AS score
FROM comparable_links JOIN local_records_collapsed USING (source_id)
LEFT JOIN term_pairs USING (seq)
WHERE kind = 'meeting' GROUP BY seq
