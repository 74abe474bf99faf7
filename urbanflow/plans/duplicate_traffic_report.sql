WITH per_row AS (
  SELECT id, "begin", "end", vclass, count(*) AS n
  FROM traffic_readings
  GROUP BY id, "begin", "end", vclass, entered, "left", speed, speedRelative
), per_key AS (
  SELECT sum(n) AS rows_, count(*) AS distinct_ FROM per_row GROUP BY id, "begin", "end", vclass
)
SELECT CAST(sum(rows_) AS BIGINT) AS rows, CAST(sum(distinct_) AS BIGINT) AS distinct_rows,
       CAST(sum(rows_) - sum(distinct_) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE rows_ > 1) AS repeated_keys
FROM per_key
