SELECT PK, greatest(CASE WHEN isfinite(HEIGHT) THEN HEIGHT ELSE 10.0 END * 0.3, 2.0) AS elevation
FROM buildings
