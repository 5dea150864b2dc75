SELECT inspection_id, dba_name, aka_name, license_no, facility_type, risk, address, city, state, zip,
       inspection_date, inspection_type, results, violations, latitude, longitude, location
FROM food_inspections
WHERE inspection_id IS NOT NULL
