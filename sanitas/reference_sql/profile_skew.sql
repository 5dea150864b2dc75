WITH long AS (
  SELECT 'inspection_id' AS column_name, CAST(inspection_id AS DOUBLE) AS v FROM food_inspections
  UNION ALL SELECT 'latitude', latitude FROM food_inspections
  UNION ALL SELECT 'longitude', longitude FROM food_inspections
), stats AS (
  SELECT column_name, count(v) AS n, avg(v) AS m, min(v) AS lo, max(v) AS hi FROM long GROUP BY column_name
), moments AS (
  SELECT s.column_name, s.n, s.lo, s.hi,
         avg(pow(l.v - s.m, 2)) AS m2, avg(pow(l.v - s.m, 3)) AS m3
  FROM stats s LEFT JOIN long l ON l.column_name = s.column_name AND l.v IS NOT NULL
  GROUP BY s.column_name, s.n, s.lo, s.hi
)
SELECT column_name, CAST(n AS BIGINT) AS n,
  CASE WHEN n < 3 THEN NULL WHEN lo = hi THEN 0.0
       ELSE sqrt(n * (n - 1.0)) / (n - 2.0) * m3 / pow(m2, 1.5) END AS skewness
FROM moments
