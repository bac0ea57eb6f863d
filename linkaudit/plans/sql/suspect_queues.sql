-- uses: decision_states, comparable_links, check_life_dates, check_person_name, check_author_title
SELECT seq, queue, source_id, target_id, source_heading, target_heading
FROM (SELECT seq, 'dates' AS queue FROM check_life_dates WHERE dates_result = 'conflict'
      UNION ALL
      SELECT seq, 'forms' FROM check_person_name JOIN check_life_dates USING (seq)
      WHERE NOT passed AND dates_result IS DISTINCT FROM 'confirmed'
      UNION ALL SELECT seq, 'types' FROM check_author_title WHERE finding = 'author_title_target'
      UNION ALL SELECT seq, 'errors' FROM check_author_title WHERE finding = 'error_lookup'
      UNION ALL
      SELECT seq, 'errors' FROM decision_states ANTI JOIN comparable_links USING (seq)
      WHERE in_scope)
JOIN decisions USING (seq)
