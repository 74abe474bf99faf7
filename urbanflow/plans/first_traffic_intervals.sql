SELECT CAST(row_number() OVER (ORDER BY "begin" NULLS LAST, "end" NULLS LAST) AS INTEGER) AS rank,
       "begin", "end"
FROM (SELECT DISTINCT "begin", "end" FROM traffic_readings)
ORDER BY "begin" NULLS LAST, "end" NULLS LAST
LIMIT 10
