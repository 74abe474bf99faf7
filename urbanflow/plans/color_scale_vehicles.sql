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
), scaled AS (
  SELECT id, "begin", "end", vehicles,
         CASE WHEN vehicles IS NULL OR lo IS NULL OR hi IS NULL OR NOT isfinite(vehicles) OR NOT isfinite(lo)
                 OR NOT isfinite(hi) OR hi <= lo THEN NULL
            ELSE least(greatest((vehicles - lo) / (hi - lo + 1e-9), 0.0), 1.0) END AS t
  FROM rollup, (SELECT min(vehicles) AS lo, max(vehicles) AS hi FROM rollup)
)
SELECT id, "begin", "end", vehicles,
       CAST(CASE WHEN t IS NULL THEN 200 WHEN t < 0.5 THEN floor(2.0 * t * 255.0 + 0.5) ELSE 255 END AS INTEGER) AS r,
       CAST(CASE WHEN t IS NULL THEN 200 WHEN t < 0.5 THEN 255 ELSE floor((1.0 - 2.0 * (t - 0.5)) * 255.0 + 0.5) END AS INTEGER) AS g,
       CAST(CASE WHEN t IS NULL THEN 200 ELSE 0 END AS INTEGER) AS b,
       CAST(CASE WHEN t IS NULL THEN 120 ELSE 220 END AS INTEGER) AS a
FROM scaled
