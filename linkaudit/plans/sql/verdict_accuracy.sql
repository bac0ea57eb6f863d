-- uses: verdicts_by_kind, decision_states, agency_targets
SELECT rule_set, coalesce(verdict, 'none') AS verdict, count(*) AS n_links,
       count(agency_target) AS n_judged,
       count(agency_target) FILTER (target_id IS DISTINCT FROM agency_target) AS n_wrong,
       n_wrong / nullif(n_judged, 0) AS wrong_rate
FROM verdicts_by_kind LEFT JOIN agency_targets USING (source_id)
WHERE seq IN (SELECT seq FROM decision_states WHERE in_scope)
GROUP BY 1, 2
