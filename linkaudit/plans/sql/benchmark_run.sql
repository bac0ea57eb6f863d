-- uses: benchmark_partner, benchmark_agency, benchmark_trials, decision_states
WITH outcomes AS (
    SELECT 'partner' AS provider, outcome FROM benchmark_partner
    UNION ALL SELECT 'agency', outcome FROM benchmark_agency
    UNION ALL SELECT 'trials', outcome FROM benchmark_trials
    UNION ALL SELECT unnest(['partner', 'agency', 'trials']), NULL),
counts AS (
    SELECT provider,
           count(*) FILTER (outcome IN ('agree', 'diverge', 'both_null')) AS n_overlap,
           count(*) FILTER (outcome IN ('agree', 'both_null')) AS n_agree,
           count(*) FILTER (outcome IN ('diverge', 'both_null')) AS n_diverge,
           count(*) FILTER (outcome = 'false_no_match') AS n_false_no_match,
           count(*) FILTER (outcome = 'missed_match') AS n_missed_match,
           count(*) FILTER (outcome = 'false_match') AS n_false_match,
           count(*) FILTER (outcome = 'agree_no_match') AS n_agree_no_match,
           count(*) FILTER (outcome = 'missed_no_match') AS n_missed_no_match,
           count(*) FILTER (outcome = 'ignored') AS n_ignored,
           count(*) FILTER (outcome = 'leftover') AS n_leftover
    FROM outcomes GROUP BY provider),
totals AS (
    SELECT nullif(count(*) FILTER (state = 'auto_match'), 0) AS matches,
           nullif(count(*) FILTER (state = 'auto_no_match'), 0) AS non_matches
    FROM decision_states)
SELECT counts.*,
       round_even(1000 * n_agree / nullif(n_overlap, 0), 0) / 10 AS agree_pct,
       round_even(1000 * n_diverge / nullif(n_overlap, 0), 0) / 10 AS diverge_pct,
       round_even(1000 * n_false_no_match / non_matches, 0) / 10 AS false_no_match_pct,
       if(provider = 'agency', round_even(1000 * n_agree_no_match / non_matches, 0) / 10, NULL)
           AS agree_no_match_pct,
       if(provider = 'agency', round_even(1000 * n_false_match / matches, 0) / 10, NULL)
           AS false_match_pct
FROM counts, totals
