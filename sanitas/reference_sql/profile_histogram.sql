WITH long AS (
  SELECT 'inspection_id' AS column_name, CAST(inspection_id AS DOUBLE) AS v FROM food_inspections
  UNION ALL SELECT 'latitude', latitude FROM food_inspections
  UNION ALL SELECT 'longitude', longitude FROM food_inspections
), stats AS (
  SELECT column_name,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM long WHERE v IS NOT NULL GROUP BY column_name
), binned AS (
  SELECT l.column_name, least(CAST(floor((l.v - s.lo) / ((s.hi - s.lo) / 10.0)) AS INTEGER), 9) AS bin
  FROM long l JOIN stats s USING (column_name) WHERE l.v IS NOT NULL
), grid AS (
  SELECT s.column_name, b.bin, s.lo, s.hi FROM stats s, (SELECT CAST(range AS INTEGER) AS bin FROM range(10)) b
)
SELECT g.column_name, g.bin,
       g.lo + g.bin * ((g.hi - g.lo) / 10.0) AS lower,
       g.lo + (g.bin + 1) * ((g.hi - g.lo) / 10.0) AS upper,
       CAST(count(x.bin) AS BIGINT) AS n_values
FROM grid g LEFT JOIN binned x ON x.column_name = g.column_name AND x.bin = g.bin
GROUP BY g.column_name, g.bin, g.lo, g.hi
