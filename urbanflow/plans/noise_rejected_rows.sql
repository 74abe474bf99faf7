WITH p AS (
  SELECT seq, PK, "begin" AS begin_text, "end" AS end_text,
         CASE WHEN regexp_full_match(replace(regexp_replace("begin", '^\s+|\s+$', '', 'g'), ' ', 'T'), '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(CASE WHEN length(replace(regexp_replace("begin", '^\s+|\s+$', '', 'g'), ' ', 'T')) = 10 THEN replace(regexp_replace("begin", '^\s+|\s+$', '', 'g'), ' ', 'T') || 'T00:00:00Z' WHEN regexp_matches(replace(regexp_replace("begin", '^\s+|\s+$', '', 'g'), ' ', 'T'), '(Z|[+-]\d{2}:\d{2})$') THEN replace(regexp_replace("begin", '^\s+|\s+$', '', 'g'), ' ', 'T') ELSE replace(regexp_replace("begin", '^\s+|\s+$', '', 'g'), ' ', 'T') || 'Z' END AS TIMESTAMPTZ) END AS b,
         CASE WHEN regexp_full_match(replace(regexp_replace("end", '^\s+|\s+$', '', 'g'), ' ', 'T'), '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(CASE WHEN length(replace(regexp_replace("end", '^\s+|\s+$', '', 'g'), ' ', 'T')) = 10 THEN replace(regexp_replace("end", '^\s+|\s+$', '', 'g'), ' ', 'T') || 'T00:00:00Z' WHEN regexp_matches(replace(regexp_replace("end", '^\s+|\s+$', '', 'g'), ' ', 'T'), '(Z|[+-]\d{2}:\d{2})$') THEN replace(regexp_replace("end", '^\s+|\s+$', '', 'g'), ' ', 'T') ELSE replace(regexp_replace("end", '^\s+|\s+$', '', 'g'), ' ', 'T') || 'Z' END AS TIMESTAMPTZ) END AS e
  FROM noise_readings
)
SELECT seq, PK, begin_text, end_text,
       CASE WHEN b IS NULL AND e IS NULL THEN 'both' WHEN b IS NULL THEN 'begin' ELSE 'end' END AS reason
FROM p WHERE b IS NULL OR e IS NULL
