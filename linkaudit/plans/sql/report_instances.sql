-- The instance that each report's file name holds.
SELECT report_file,
       nullif(regexp_extract(regexp_extract(report_file, '[^/]*$'),
                             '[\pL\pM\p{Nd}\p{Pc}]+-[\pL\pM\p{Nd}\p{Pc}]+'), '') AS instance
FROM (SELECT report_file FROM decisions
      UNION SELECT report_file FROM undecided
      UNION SELECT report_file FROM past_decisions)
