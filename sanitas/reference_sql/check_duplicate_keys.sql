WITH versions AS (
  SELECT inspection_id, count(*) AS c
  FROM food_inspections
  WHERE inspection_id IS NOT NULL
  GROUP BY inspection_id, dba_name, aka_name, license_no, facility_type, risk, address, city, state, zip,
           inspection_date, inspection_type, results, violations, latitude, longitude, location
)
SELECT inspection_id, CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions
FROM versions
GROUP BY inspection_id
HAVING sum(c) > 1
