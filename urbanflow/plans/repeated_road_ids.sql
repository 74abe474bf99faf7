SELECT id, count(*) AS rows,
       count(DISTINCT geometry) + max(CASE WHEN geometry IS NULL THEN 1 ELSE 0 END) AS distinct_shapes,
       count(DISTINCT geometry) + max(CASE WHEN geometry IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting
FROM roads GROUP BY id HAVING count(*) >= 2
