SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT "begin", "end" FROM traffic_readings)) AS distinct_intervals,
       count(DISTINCT CAST("begin" AS DATE)) AS distinct_days
FROM traffic_readings
