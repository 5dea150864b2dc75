WITH versions AS (
  SELECT inspection_id, dba_name, aka_name, license_no, facility_type, risk, address, city, state, zip, inspection_date, inspection_type, results, violations, latitude, longitude, location, CAST(count(*) AS BIGINT) AS n_copies
  FROM food_inspections
  GROUP BY inspection_id, dba_name, aka_name, license_no, facility_type, risk, address, city, state, zip, inspection_date, inspection_type, results, violations, latitude, longitude, location
)
SELECT *, count(*) OVER (PARTITION BY inspection_id) > 1 AS conflicting
FROM versions
