SELECT 'inspection_id' AS column_name, 1 AS position, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(inspection_id) AS BIGINT) AS n_non_null FROM food_inspections
UNION ALL
SELECT 'dba_name' AS column_name, 2 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(dba_name) AS BIGINT) AS n_non_null FROM food_inspections
UNION ALL
SELECT 'aka_name' AS column_name, 3 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(aka_name) AS BIGINT) AS n_non_null FROM food_inspections
UNION ALL
SELECT 'license_no' AS column_name, 4 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(license_no) AS BIGINT) AS n_non_null FROM food_inspections
UNION ALL
SELECT 'facility_type' AS column_name, 5 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(facility_type) AS BIGINT) AS n_non_null FROM food_inspections
UNION ALL
SELECT 'risk' AS column_name, 6 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(risk) AS BIGINT) AS n_non_null FROM food_inspections
UNION ALL
SELECT 'address' AS column_name, 7 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(address) AS BIGINT) AS n_non_null FROM food_inspections
UNION ALL
SELECT 'city' AS column_name, 8 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(city) AS BIGINT) AS n_non_null FROM food_inspections
UNION ALL
SELECT 'state' AS column_name, 9 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(state) AS BIGINT) AS n_non_null FROM food_inspections
UNION ALL
SELECT 'zip' AS column_name, 10 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(zip) AS BIGINT) AS n_non_null FROM food_inspections
UNION ALL
SELECT 'inspection_date' AS column_name, 11 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(inspection_date) AS BIGINT) AS n_non_null FROM food_inspections
UNION ALL
SELECT 'inspection_type' AS column_name, 12 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(inspection_type) AS BIGINT) AS n_non_null FROM food_inspections
UNION ALL
SELECT 'results' AS column_name, 13 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(results) AS BIGINT) AS n_non_null FROM food_inspections
UNION ALL
SELECT 'violations' AS column_name, 14 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(violations) AS BIGINT) AS n_non_null FROM food_inspections
UNION ALL
SELECT 'latitude' AS column_name, 15 AS position, 'double' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(latitude) AS BIGINT) AS n_non_null FROM food_inspections
UNION ALL
SELECT 'longitude' AS column_name, 16 AS position, 'double' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(longitude) AS BIGINT) AS n_non_null FROM food_inspections
UNION ALL
SELECT 'location' AS column_name, 17 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(location) AS BIGINT) AS n_non_null FROM food_inspections
