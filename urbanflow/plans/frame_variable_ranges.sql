WITH weighted AS (
  SELECT id, "begin", "end",
         (CASE WHEN isfinite(entered) THEN entered END + CASE WHEN isfinite("left") THEN "left" END) / 2.0 AS w,
         CASE WHEN isfinite(speed) THEN speed END AS speed,
         CASE WHEN isfinite(speedRelative) THEN speedRelative END AS srel
  FROM traffic_readings WHERE "begin" IS NOT NULL AND "end" IS NOT NULL
), rollup AS (
  SELECT id, "begin", "end", coalesce(sum(w), 0.0) AS vehicles,
         CASE WHEN sum(w) > 0 THEN coalesce(sum(speed * w), 0.0) / sum(w) END AS speed,
         CASE WHEN sum(w) > 0 THEN coalesce(sum(srel * w), 0.0) / sum(w) END AS speedRelative
  FROM weighted GROUP BY id, "begin", "end"
), layer AS (
  SELECT r.id, r."begin", r."end", r.vehicles, r.speed, r.speedRelative
  FROM rollup r LEFT JOIN roads s ON r.id = s.id
), slots AS (
  SELECT catalog, CAST(pos - 1 AS INTEGER) AS position, len(intervals) AS n,
         intervals[pos]."begin" AS begin_text, intervals[pos]."end" AS end_text
  FROM timeline_catalogs, range(1, len(intervals) + 1) AS t(pos)
  WHERE intervals IS NOT NULL
), frames AS (
  SELECT catalog, position, begin_text, end_text, n,
         CASE WHEN regexp_full_match(replace(begin_text, ' ', 'T'), '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?') THEN TRY_CAST(replace(begin_text, ' ', 'T') AS TIMESTAMP) END AS frame_begin,
         CASE WHEN regexp_full_match(replace(end_text, ' ', 'T'), '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?') THEN TRY_CAST(replace(end_text, ' ', 'T') AS TIMESTAMP) END AS frame_end
  FROM slots
), pairs AS (
  SELECT f.catalog, f.position, f.frame_begin, f.frame_end, l.id, l."begin", l."end", l.vehicles
  FROM frames f JOIN layer l
    ON (f.frame_begin IS NULL OR l."end" >= f.frame_begin)
   AND (f.frame_end IS NULL OR l."begin" <= f.frame_end)
), agg AS (
  SELECT catalog, position, count(*) AS n_rows, min(vehicles) AS lo, max(vehicles) AS hi
  FROM pairs GROUP BY catalog, position
)
SELECT f.catalog, f.position, coalesce(a.n_rows, 0) AS rows, a.lo AS min_vehicles,
       a.hi AS max_vehicles
FROM frames f LEFT JOIN agg a ON f.catalog = a.catalog AND f.position = a.position
