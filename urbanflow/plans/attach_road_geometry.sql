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
)
SELECT r.id, r."begin", r."end", r.vehicles, r.speed, r.speedRelative, s.geometry
FROM rollup r LEFT JOIN roads s ON r.id = s.id
