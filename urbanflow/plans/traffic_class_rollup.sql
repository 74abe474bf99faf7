WITH clean AS (
  SELECT id, "begin", "end", vclass,
         (CASE WHEN isfinite(entered) THEN entered END
          + CASE WHEN isfinite("left") THEN "left" END) / 2.0 AS w,
         CASE WHEN isfinite(speed) THEN speed END AS speed
  FROM traffic_readings
), valid AS (
  SELECT * FROM clean WHERE "begin" IS NOT NULL AND "end" IS NOT NULL
), classes AS (
  SELECT DISTINCT vclass FROM traffic_readings WHERE vclass IS NOT NULL
), timed AS (
  SELECT DISTINCT vclass FROM valid WHERE vclass IS NOT NULL
), groups AS (
  SELECT DISTINCT id, "begin", "end" FROM valid WHERE vclass IS NOT NULL
), sums AS (
  SELECT id, "begin", "end", vclass, coalesce(sum(w), 0.0) AS vehicles,
         coalesce(sum(speed * w), 0.0) AS sw
  FROM valid WHERE vclass IS NOT NULL
  GROUP BY id, "begin", "end", vclass
)
SELECT g.id, g."begin", g."end", c.vclass,
       CASE WHEN t.vclass IS NULL THEN NULL ELSE coalesce(s.vehicles, 0.0) END AS vehicles,
       CASE WHEN t.vclass IS NULL OR coalesce(s.vehicles, 0.0) = 0 THEN NULL
            ELSE s.sw / s.vehicles END AS speed
FROM groups g CROSS JOIN classes c
LEFT JOIN timed t ON t.vclass = c.vclass
LEFT JOIN sums s ON s.id = g.id AND s."begin" = g."begin" AND s."end" = g."end" AND s.vclass = c.vclass
