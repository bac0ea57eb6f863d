SELECT source_id, kind, arg_min(repo_id, seq) AS repo_id, arg_min(tag, seq) AS tag,
       arg_min(subfields, seq) AS subfields, count(*) AS n_rows
FROM (SELECT * FROM local_records WHERE source_id IS NOT NULL
      QUALIFY kind = first_value(kind) OVER (PARTITION BY source_id ORDER BY seq))
GROUP BY source_id, kind
