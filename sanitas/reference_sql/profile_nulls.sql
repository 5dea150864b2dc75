SELECT 'inspection_id' AS column_name, CAST(count(*) - count(inspection_id) AS BIGINT) AS n_null FROM food_inspections
UNION ALL
SELECT 'dba_name' AS column_name, CAST(count(*) - count(dba_name) AS BIGINT) AS n_null FROM food_inspections
UNION ALL
SELECT 'aka_name' AS column_name, CAST(count(*) - count(aka_name) AS BIGINT) AS n_null FROM food_inspections
UNION ALL
SELECT 'license_no' AS column_name, CAST(count(*) - count(license_no) AS BIGINT) AS n_null FROM food_inspections
UNION ALL
SELECT 'facility_type' AS column_name, CAST(count(*) - count(facility_type) AS BIGINT) AS n_null FROM food_inspections
UNION ALL
SELECT 'risk' AS column_name, CAST(count(*) - count(risk) AS BIGINT) AS n_null FROM food_inspections
UNION ALL
SELECT 'address' AS column_name, CAST(count(*) - count(address) AS BIGINT) AS n_null FROM food_inspections
UNION ALL
SELECT 'city' AS column_name, CAST(count(*) - count(city) AS BIGINT) AS n_null FROM food_inspections
UNION ALL
SELECT 'state' AS column_name, CAST(count(*) - count(state) AS BIGINT) AS n_null FROM food_inspections
UNION ALL
SELECT 'zip' AS column_name, CAST(count(*) - count(zip) AS BIGINT) AS n_null FROM food_inspections
UNION ALL
SELECT 'inspection_date' AS column_name, CAST(count(*) - count(inspection_date) AS BIGINT) AS n_null FROM food_inspections
UNION ALL
SELECT 'inspection_type' AS column_name, CAST(count(*) - count(inspection_type) AS BIGINT) AS n_null FROM food_inspections
UNION ALL
SELECT 'results' AS column_name, CAST(count(*) - count(results) AS BIGINT) AS n_null FROM food_inspections
UNION ALL
SELECT 'violations' AS column_name, CAST(count(*) - count(violations) AS BIGINT) AS n_null FROM food_inspections
UNION ALL
SELECT 'latitude' AS column_name, CAST(count(*) - count(latitude) AS BIGINT) AS n_null FROM food_inspections
UNION ALL
SELECT 'longitude' AS column_name, CAST(count(*) - count(longitude) AS BIGINT) AS n_null FROM food_inspections
UNION ALL
SELECT 'location' AS column_name, CAST(count(*) - count(location) AS BIGINT) AS n_null FROM food_inspections
