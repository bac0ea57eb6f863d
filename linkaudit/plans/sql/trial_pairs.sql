SELECT seq, source_id, target_id, source_heading, candidate_name,
       count(*) OVER link AS n_rows, count(DISTINCT bib_id) OVER link AS n_bibs
FROM agency_trials WINDOW link AS (PARTITION BY source_id, target_id)
QUALIFY seq = min(seq) OVER link
