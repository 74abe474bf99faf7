SELECT PK, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT b.HEIGHT, b.POP, b.geometry FROM buildings b WHERE b.PK = o.PK)) = 1 AS identical
FROM buildings o GROUP BY PK HAVING count(*) >= 2
