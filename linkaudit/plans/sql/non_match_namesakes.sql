-- uses: local_person_fields, non_match_review_list, registry_persons, life_dates
SELECT source_id, target_id, f100a AS name,
       s.text IS NOT NULL AND t.text IS NOT NULL AS dates_confirmed
FROM local_person_fields l SEMI JOIN non_match_review_list USING (source_id)
JOIN registry_persons r USING (f100a)
LEFT JOIN life_dates s ON s.text = l.f100d LEFT JOIN life_dates t ON t.text = r.f100d
WHERE f100a <> '' AND (true IN [s.digits[i] <> t.digits[i] FOR i IN range(1, 9)]) IS NOT TRUE
