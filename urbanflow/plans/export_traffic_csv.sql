SELECT count(*) AS rows FROM traffic_readings
