SELECT CAST(row_number() OVER (ORDER BY vclass) - 1 AS INTEGER) AS position, vclass
FROM (SELECT DISTINCT vclass FROM traffic_readings WHERE vclass IS NOT NULL)
