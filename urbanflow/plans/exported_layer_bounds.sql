WITH fields AS (
  SELECT feature_id,
         CASE WHEN regexp_full_match(replace("begin", ' ', 'T'), '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN timezone('UTC', TRY_CAST(CASE WHEN length(replace("begin", ' ', 'T')) = 10 THEN replace("begin", ' ', 'T') || 'T00:00:00Z' WHEN regexp_matches(replace("begin", ' ', 'T'), '(Z|[+-]\d{2}:\d{2})$') THEN replace("begin", ' ', 'T') ELSE replace("begin", ' ', 'T') || 'Z' END AS TIMESTAMPTZ)) END AS pb,
         CASE WHEN regexp_full_match(replace("end", ' ', 'T'), '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN timezone('UTC', TRY_CAST(CASE WHEN length(replace("end", ' ', 'T')) = 10 THEN replace("end", ' ', 'T') || 'T00:00:00Z' WHEN regexp_matches(replace("end", ' ', 'T'), '(Z|[+-]\d{2}:\d{2})$') THEN replace("end", ' ', 'T') ELSE replace("end", ' ', 'T') || 'Z' END AS TIMESTAMPTZ)) END AS pe,
         CASE WHEN regexp_full_match(replace(start, ' ', 'T'), '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN timezone('UTC', TRY_CAST(CASE WHEN length(replace(start, ' ', 'T')) = 10 THEN replace(start, ' ', 'T') || 'T00:00:00Z' WHEN regexp_matches(replace(start, ' ', 'T'), '(Z|[+-]\d{2}:\d{2})$') THEN replace(start, ' ', 'T') ELSE replace(start, ' ', 'T') || 'Z' END AS TIMESTAMPTZ)) END AS ps,
         CASE WHEN regexp_full_match(replace(coalesce(nullif(timestamp, ''), nullif(time, ''), nullif(datetime, '')), ' ', 'T'), '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN timezone('UTC', TRY_CAST(CASE WHEN length(replace(coalesce(nullif(timestamp, ''), nullif(time, ''), nullif(datetime, '')), ' ', 'T')) = 10 THEN replace(coalesce(nullif(timestamp, ''), nullif(time, ''), nullif(datetime, '')), ' ', 'T') || 'T00:00:00Z' WHEN regexp_matches(replace(coalesce(nullif(timestamp, ''), nullif(time, ''), nullif(datetime, '')), ' ', 'T'), '(Z|[+-]\d{2}:\d{2})$') THEN replace(coalesce(nullif(timestamp, ''), nullif(time, ''), nullif(datetime, '')), ' ', 'T') ELSE replace(coalesce(nullif(timestamp, ''), nullif(time, ''), nullif(datetime, '')), ' ', 'T') || 'Z' END AS TIMESTAMPTZ)) END AS pt,
         coalesce(nullif(date, ''), nullif(day, '')) AS d,
         coalesce(nullif(hour, ''), nullif(heure, ''), nullif(h, '')) AS hh
  FROM layer_features
), hours AS (
  SELECT *, regexp_full_match(hh, '\s*[+-]?\d+\s*') AS hour_ok,
         TRY_CAST(regexp_replace(hh, '\s', '', 'g') AS BIGINT) AS hour
  FROM fields
), ruled AS (
  SELECT *, CAST(CASE WHEN pb IS NOT NULL OR pe IS NOT NULL THEN 1
                      WHEN ps IS NOT NULL THEN 2
                      WHEN pt IS NOT NULL THEN 3
                      WHEN d IS NOT NULL AND hh IS NOT NULL AND hour_ok THEN 4
                      WHEN d IS NOT NULL THEN 5 ELSE 0 END AS INTEGER) AS rule,
         CASE WHEN hour BETWEEN 0 AND 23 THEN lpad(CAST(hour AS VARCHAR), 2, '0') END AS hh2
  FROM hours
), resolved AS (
  SELECT feature_id, rule,
         CASE rule WHEN 1 THEN pb WHEN 2 THEN ps WHEN 3 THEN pt
                   WHEN 4 THEN CASE WHEN regexp_full_match(replace(d || 'T' || hh2 || ':00:00', ' ', 'T'), '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN timezone('UTC', TRY_CAST(CASE WHEN length(replace(d || 'T' || hh2 || ':00:00', ' ', 'T')) = 10 THEN replace(d || 'T' || hh2 || ':00:00', ' ', 'T') || 'T00:00:00Z' WHEN regexp_matches(replace(d || 'T' || hh2 || ':00:00', ' ', 'T'), '(Z|[+-]\d{2}:\d{2})$') THEN replace(d || 'T' || hh2 || ':00:00', ' ', 'T') ELSE replace(d || 'T' || hh2 || ':00:00', ' ', 'T') || 'Z' END AS TIMESTAMPTZ)) END
                   WHEN 5 THEN CASE WHEN regexp_full_match(replace(d || 'T00:00:00', ' ', 'T'), '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN timezone('UTC', TRY_CAST(CASE WHEN length(replace(d || 'T00:00:00', ' ', 'T')) = 10 THEN replace(d || 'T00:00:00', ' ', 'T') || 'T00:00:00Z' WHEN regexp_matches(replace(d || 'T00:00:00', ' ', 'T'), '(Z|[+-]\d{2}:\d{2})$') THEN replace(d || 'T00:00:00', ' ', 'T') ELSE replace(d || 'T00:00:00', ' ', 'T') || 'Z' END AS TIMESTAMPTZ)) END END AS "begin",
         CASE rule WHEN 1 THEN pe WHEN 2 THEN pe WHEN 3 THEN pt
                   WHEN 4 THEN CASE WHEN regexp_full_match(replace(d || 'T' || hh2 || ':59:59', ' ', 'T'), '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN timezone('UTC', TRY_CAST(CASE WHEN length(replace(d || 'T' || hh2 || ':59:59', ' ', 'T')) = 10 THEN replace(d || 'T' || hh2 || ':59:59', ' ', 'T') || 'T00:00:00Z' WHEN regexp_matches(replace(d || 'T' || hh2 || ':59:59', ' ', 'T'), '(Z|[+-]\d{2}:\d{2})$') THEN replace(d || 'T' || hh2 || ':59:59', ' ', 'T') ELSE replace(d || 'T' || hh2 || ':59:59', ' ', 'T') || 'Z' END AS TIMESTAMPTZ)) END
                   WHEN 5 THEN CASE WHEN regexp_full_match(replace(d || 'T23:59:59', ' ', 'T'), '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN timezone('UTC', TRY_CAST(CASE WHEN length(replace(d || 'T23:59:59', ' ', 'T')) = 10 THEN replace(d || 'T23:59:59', ' ', 'T') || 'T00:00:00Z' WHEN regexp_matches(replace(d || 'T23:59:59', ' ', 'T'), '(Z|[+-]\d{2}:\d{2})$') THEN replace(d || 'T23:59:59', ' ', 'T') ELSE replace(d || 'T23:59:59', ' ', 'T') || 'Z' END AS TIMESTAMPTZ)) END END AS "end"
  FROM ruled
)
SELECT min("begin") AS min_begin, max("end") AS max_end FROM resolved
