SELECT id, CAST("begin" AS DATE) AS day,
       coalesce(sum((CASE WHEN isfinite(entered) THEN entered END
                    + CASE WHEN isfinite("left") THEN "left" END) / 2.0), 0.0) AS vehicles,
       count(*) AS readings
FROM traffic_readings
WHERE "begin" IS NOT NULL AND "end" IS NOT NULL
GROUP BY id, CAST("begin" AS DATE)
