WITH per_class AS (
  SELECT "begin", "end", vclass,
         coalesce(sum((CASE WHEN isfinite(entered) THEN entered END
                      + CASE WHEN isfinite("left") THEN "left" END) / 2.0), 0.0) AS vehicles
  FROM traffic_readings
  WHERE "begin" IS NOT NULL AND "end" IS NOT NULL
  GROUP BY "begin", "end", vclass
)
SELECT "begin", "end", vclass, vehicles,
       CASE WHEN sum(vehicles) OVER (PARTITION BY "begin", "end") <> 0
            THEN vehicles / sum(vehicles) OVER (PARTITION BY "begin", "end") END AS share
FROM per_class
