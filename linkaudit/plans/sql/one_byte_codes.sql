-- DuckDB's levenshtein counts bytes. Translating the letters of a pair to these codes first makes
-- it count code points.
SELECT string_agg(chr(code::INTEGER), '' ORDER BY code) AS codes FROM range(1, 128) t(code)
