-- uses: check_author_title
SELECT target_id, if(response_seq IS NULL, 'never_fetched', 'failed') AS reason,
       count(*) AS n_links,
       (SELECT count(DISTINCT fetched_at) FROM registry_responses r
        WHERE r.target_id = a.target_id) AS n_attempts,
       status AS last_status
FROM check_author_title a
WHERE target_id IS NOT NULL AND (response_seq IS NULL OR finding = 'error_lookup')
GROUP BY target_id, response_seq, status
