WITH won AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY inspection_id ORDER BY published_at DESC, update_id DESC) AS rn
    FROM inspection_updates
  ) WHERE rn = 1
)
SELECT f.* FROM food_inspections f
WHERE NOT EXISTS (SELECT 1 FROM inspection_updates u WHERE u.inspection_id = f.inspection_id)
UNION ALL
SELECT inspection_id, dba_name, aka_name, license_no, facility_type, risk, address, city, state, zip,
       inspection_date, inspection_type, results, violations, latitude, longitude, location
FROM won WHERE change_type = 'upsert'
