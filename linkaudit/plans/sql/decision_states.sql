-- uses: report_instances
SELECT seq, instance, source_id, target_id,
       CASE WHEN decision = 'auto' AND n_candidates = '0' THEN 'auto_no_match'
            WHEN decision = 'auto' THEN 'auto_match'
            ELSE 'non_auto' END AS state,
       coalesce(decision = 'auto' AND target_repo = 'registry', false) AS in_scope
FROM decisions JOIN report_instances USING (report_file)
