SELECT CAST(row_number() OVER (ORDER BY "begin", "end") - 1 AS BIGINT) AS position,
       "begin", "end",
       strftime("begin", '%Y-%m-%dT%H:%M:%S') AS begin_text,
       strftime("end", '%Y-%m-%dT%H:%M:%S') AS end_text
FROM (SELECT DISTINCT "begin", "end" FROM traffic_readings
      WHERE "begin" IS NOT NULL AND "end" IS NOT NULL)
