-- Each decision under the rules for its source's kind.
-- uses: validate_body_links, validate_person_links, local_records_collapsed
WITH bodies AS (
    SELECT source_id FROM local_records_collapsed WHERE kind IN ('corporate', 'meeting'))
SELECT *, 'body' AS rule_set FROM validate_body_links SEMI JOIN bodies USING (source_id)
UNION ALL
SELECT *, NULL, 'person' FROM validate_person_links ANTI JOIN bodies USING (source_id)
