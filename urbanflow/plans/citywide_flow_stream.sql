SELECT "begin", "end",
       coalesce(sum((CASE WHEN isfinite(entered) THEN entered END
                    + CASE WHEN isfinite("left") THEN "left" END) / 2.0), 0.0) AS vehicles,
       count(DISTINCT id) AS roads
FROM traffic_readings
WHERE "begin" IS NOT NULL AND "end" IS NOT NULL
GROUP BY "begin", "end"
