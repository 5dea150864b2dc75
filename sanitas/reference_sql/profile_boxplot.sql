WITH long AS (
  SELECT 'inspection_id' AS column_name, CAST(inspection_id AS DOUBLE) AS v FROM food_inspections
  UNION ALL SELECT 'latitude', latitude FROM food_inspections
  UNION ALL SELECT 'longitude', longitude FROM food_inspections
), q AS (
  SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM long WHERE v IS NOT NULL GROUP BY column_name
), w AS (
  SELECT q.column_name, q.q1, q.median, q.q3,
         min(l.v) FILTER (WHERE l.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
         max(l.v) FILTER (WHERE l.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
  FROM q JOIN long l ON l.column_name = q.column_name AND l.v IS NOT NULL
  GROUP BY q.column_name, q.q1, q.median, q.q3
)
SELECT w.column_name, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
       CAST(count(*) FILTER (WHERE l.v < w.whisker_low OR l.v > w.whisker_high) AS BIGINT) AS n_outliers
FROM w JOIN long l ON l.column_name = w.column_name AND l.v IS NOT NULL
GROUP BY ALL
