-- uses: decision_states, check_author_title
SELECT report_file, count(*) FILTER (in_scope) AS n_in_scope,
       count(*) FILTER (NOT in_scope) AS n_out_of_scope, count(a.seq) AS n_lookups,
       round_even(100 * n_lookups / nullif(n_in_scope, 0), 0)::INTEGER AS lookup_pct
FROM decisions JOIN decision_states USING (seq) LEFT JOIN check_author_title a USING (seq)
GROUP BY report_file
