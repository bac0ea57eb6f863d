SELECT seq, report_file,
       list_filter([
           if(regexp_full_match(source_id, '[0-9]{18}'), NULL, 'bad_source_id'),
           if(NOT regexp_full_match(target_id, '[0-9]{8}[0-9X]'), 'bad_target_id', NULL),
           if(regexp_full_match(n_candidates, '[0-9]+'), NULL, 'bad_count'),
           if(coalesce(decision, '') = '', 'missing_decision', NULL),
           if(target_id IS NULL AND n_candidates IS DISTINCT FROM '0',
              'match_without_target', NULL),
           if(target_id IS NOT NULL AND n_candidates = '0', 'non_match_with_target', NULL)
       ], lambda fault: fault IS NOT NULL) AS faults
FROM decisions WHERE len(faults) > 0
