WITH told AS (
  SELECT id, "begin", "end", (entered + "left") / 2 AS w, speedRelative AS s
  FROM traffic_readings
  WHERE isfinite(entered) AND isfinite("left") AND isfinite(speedRelative) AND "begin" < "end"
), slow AS (
  SELECT id, "begin", "end", sum(w * s) / sum(w) AS mean
  FROM told WHERE w > 0 GROUP BY ALL HAVING mean < 0.5 - 1e-9
), marked AS (
  SELECT *, CASE WHEN "begin" <= max("end") OVER (PARTITION BY id ORDER BY "begin", "end"
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS starts
  FROM slow
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY "begin", "end" ROWS UNBOUNDED PRECEDING) AS episode
  FROM marked
)
SELECT id, min("begin") AS "begin", max("end") AS "end", count(*) AS intervals, min(mean) AS lowest
FROM numbered GROUP BY id, episode
