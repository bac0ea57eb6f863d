-- uses: validate_headings_only
SELECT seq, report_file, verdict, d.source_id, d.target_id,
       count(*) OVER (PARTITION BY report_file, verdict) AS n_stratum,
       n_stratum / least(n_stratum, 50) AS weight
FROM decisions d JOIN validate_headings_only USING (seq) WHERE verdict IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY report_file, verdict ORDER BY sha256(seq::VARCHAR)) <= 50
