-- uses: validate_body_links
SELECT seq, report_file, d.source_id, d.target_id, verdict, distance
FROM decisions d JOIN validate_body_links USING (seq)
WHERE verdict IN ('review_heading', 'review_meeting', 'error_missing_heading')
