-- The facts that `explain_verdicts` puts into words.
-- uses: heading_distance, score_meetings, check_corporate_name, check_person_name, check_life_dates
SELECT seq, 'body' AS rule_set,
       list_filter([if(place_ok, 'place', NULL), if(number_ok, 'number', NULL),
                    if(year_ok, 'year', NULL), if(title_ok, 'title', NULL),
                    if(c.passed, 'name', NULL)], lambda held: held IS NOT NULL) AS matched_rules,
       NULL AS source_dates, NULL AS target_dates, source_term, target_term, h.distance
FROM heading_distance h
LEFT JOIN score_meetings USING (seq) LEFT JOIN check_corporate_name c USING (seq)
UNION ALL
SELECT seq, 'person', [], source_birth || '-' || source_death, target_birth || '-' || target_death,
       source_term, target_term, distance
FROM check_person_name JOIN check_life_dates USING (seq)
