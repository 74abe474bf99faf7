WITH weighted AS (
  SELECT id, "begin", "end",
         (CASE WHEN isfinite(entered) THEN entered END
          + CASE WHEN isfinite("left") THEN "left" END) / 2.0 AS w,
         CASE WHEN isfinite(speed) THEN speed END AS speed
  FROM traffic_readings WHERE "begin" IS NOT NULL AND "end" IS NOT NULL
), rollup AS (
  SELECT id, "begin", "end", coalesce(sum(w), 0.0) AS vehicles,
         CASE WHEN sum(w) > 0 THEN coalesce(sum(speed * w), 0.0) / sum(w) END AS speed
  FROM weighted GROUP BY id, "begin", "end"
)
SELECT CAST(row_number() OVER (ORDER BY vehicles DESC, id, "begin", "end") AS INTEGER) AS rank,
       id, "begin", "end", vehicles, speed
FROM rollup
ORDER BY vehicles DESC, id, "begin", "end"
LIMIT 20
