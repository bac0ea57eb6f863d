SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_lookups,
       count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed,
       n_failed / n_lookups AS failure_rate
FROM (SELECT DISTINCT target_id, fetched_at, status FROM registry_responses)
GROUP BY 1
