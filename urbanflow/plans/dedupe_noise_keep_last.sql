WITH parsed AS (
  SELECT PK, CASE WHEN regexp_full_match(replace(regexp_replace("begin", '^\s+|\s+$', '', 'g'), ' ', 'T'), '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(CASE WHEN length(replace(regexp_replace("begin", '^\s+|\s+$', '', 'g'), ' ', 'T')) = 10 THEN replace(regexp_replace("begin", '^\s+|\s+$', '', 'g'), ' ', 'T') || 'T00:00:00Z' WHEN regexp_matches(replace(regexp_replace("begin", '^\s+|\s+$', '', 'g'), ' ', 'T'), '(Z|[+-]\d{2}:\d{2})$') THEN replace(regexp_replace("begin", '^\s+|\s+$', '', 'g'), ' ', 'T') ELSE replace(regexp_replace("begin", '^\s+|\s+$', '', 'g'), ' ', 'T') || 'Z' END AS TIMESTAMPTZ) END AS b,
         CASE WHEN regexp_full_match(replace(regexp_replace("end", '^\s+|\s+$', '', 'g'), ' ', 'T'), '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(CASE WHEN length(replace(regexp_replace("end", '^\s+|\s+$', '', 'g'), ' ', 'T')) = 10 THEN replace(regexp_replace("end", '^\s+|\s+$', '', 'g'), ' ', 'T') || 'T00:00:00Z' WHEN regexp_matches(replace(regexp_replace("end", '^\s+|\s+$', '', 'g'), ' ', 'T'), '(Z|[+-]\d{2}:\d{2})$') THEN replace(regexp_replace("end", '^\s+|\s+$', '', 'g'), ' ', 'T') ELSE replace(regexp_replace("end", '^\s+|\s+$', '', 'g'), ' ', 'T') || 'Z' END AS TIMESTAMPTZ) END AS e,
         Lden, LAeq, seq
  FROM noise_readings
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY PK, b, e ORDER BY seq DESC) AS rn
  FROM parsed WHERE b IS NOT NULL AND e IS NOT NULL
), building AS (
  SELECT k, HEIGHT, POP FROM (
    SELECT CAST(PK AS VARCHAR) AS k,
           CASE WHEN isnan(HEIGHT) THEN NULL ELSE HEIGHT END AS HEIGHT,
           CASE WHEN isnan(POP) THEN NULL ELSE POP END AS POP,
           row_number() OVER (PARTITION BY PK ORDER BY CASE WHEN isnan(HEIGHT) THEN NULL ELSE HEIGHT END DESC NULLS LAST,
                                            CASE WHEN isnan(POP) THEN NULL ELSE POP END DESC NULLS LAST) AS rn
    FROM buildings) WHERE rn = 1
), layer AS (
  SELECT r.PK, r.b AS "begin", r.e AS "end",
         CASE WHEN isnan(r.Lden) THEN NULL ELSE r.Lden END AS Lden,
         CASE WHEN isnan(r.LAeq) THEN NULL ELSE r.LAeq END AS LAeq,
         bl.HEIGHT, bl.POP, bl.k IS NOT NULL AS building_found
  FROM ranked r LEFT JOIN building bl ON r.PK = bl.k
  WHERE r.rn = 1
)
SELECT PK, b AS "begin", e AS "end", Lden, LAeq, seq FROM ranked WHERE rn = 1
