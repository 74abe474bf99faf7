WITH slots AS (
  SELECT catalog, CAST(pos - 1 AS INTEGER) AS position, len(intervals) AS n,
         intervals[pos]."begin" AS begin_text, intervals[pos]."end" AS end_text
  FROM timeline_catalogs, range(1, len(intervals) + 1) AS t(pos)
  WHERE intervals IS NOT NULL
), frames AS (
  SELECT catalog, position, begin_text, end_text, n,
         CASE WHEN regexp_full_match(replace(begin_text, ' ', 'T'), '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?') THEN TRY_CAST(replace(begin_text, ' ', 'T') AS TIMESTAMP) END AS frame_begin,
         CASE WHEN regexp_full_match(replace(end_text, ' ', 'T'), '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?') THEN TRY_CAST(replace(end_text, ' ', 'T') AS TIMESTAMP) END AS frame_end
  FROM slots
)
SELECT catalog, position, begin_text, end_text FROM frames f
WHERE NOT EXISTS (
  SELECT 1 FROM traffic_readings t
  WHERE t."begin" = f.frame_begin AND t."end" = f.frame_end)
