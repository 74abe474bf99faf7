SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, "begin" NULLS FIRST, "end" NULLS FIRST,
              vclass NULLS FIRST, entered NULLS FIRST, "left" NULLS FIRST, speed NULLS FIRST,
              speedRelative NULLS FIRST) AS INTEGER) AS rank,
       id, "begin", "end", vclass, entered, "left", speed, speedRelative
FROM traffic_readings
ORDER BY rank
LIMIT 5
