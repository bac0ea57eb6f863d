WITH bodies AS (
    SELECT * FROM registry_records WHERE record_set = 'body' AND target_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY seq) = 1),
pooled(target_id, role, fields) AS (
    SELECT target_id, 'title', [f110a, f110b, f111a, f411a] FROM bodies
    UNION ALL SELECT target_id, 'name', [f110a, f110b] FROM bodies
    UNION ALL SELECT target_id, 'place', [f111c, f411c] FROM bodies
    UNION ALL SELECT target_id, 'number', [f111n, f411n] FROM bodies
    UNION ALL SELECT target_id, 'year', [f111d, f411d] FROM bodies),
lists AS (
    SELECT *, list_filter(flatten(list_transform(fields, lambda field: string_split(field, '|'))),
                          lambda token: token <> '') AS terms
    FROM pooled)
SELECT target_id, role, generate_subscripts(terms, 1)::INTEGER AS term_no, unnest(terms) AS term
FROM lists
