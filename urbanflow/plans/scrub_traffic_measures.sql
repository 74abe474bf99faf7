SELECT id, "begin", "end", vclass,
       CASE WHEN isfinite(entered) THEN entered END AS entered,
       CASE WHEN isfinite("left") THEN "left" END AS "left",
       CASE WHEN isfinite(speed) THEN speed END AS speed,
       CASE WHEN isfinite(speedRelative) THEN speedRelative END AS speedRelative
FROM traffic_readings
