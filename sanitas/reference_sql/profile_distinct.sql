SELECT 'inspection_id' AS column_name, CAST(count(DISTINCT inspection_id) AS BIGINT) AS n_distinct FROM food_inspections
UNION ALL
SELECT 'dba_name' AS column_name, CAST(count(DISTINCT dba_name) AS BIGINT) AS n_distinct FROM food_inspections
UNION ALL
SELECT 'aka_name' AS column_name, CAST(count(DISTINCT aka_name) AS BIGINT) AS n_distinct FROM food_inspections
UNION ALL
SELECT 'license_no' AS column_name, CAST(count(DISTINCT license_no) AS BIGINT) AS n_distinct FROM food_inspections
UNION ALL
SELECT 'facility_type' AS column_name, CAST(count(DISTINCT facility_type) AS BIGINT) AS n_distinct FROM food_inspections
UNION ALL
SELECT 'risk' AS column_name, CAST(count(DISTINCT risk) AS BIGINT) AS n_distinct FROM food_inspections
UNION ALL
SELECT 'address' AS column_name, CAST(count(DISTINCT address) AS BIGINT) AS n_distinct FROM food_inspections
UNION ALL
SELECT 'city' AS column_name, CAST(count(DISTINCT city) AS BIGINT) AS n_distinct FROM food_inspections
UNION ALL
SELECT 'state' AS column_name, CAST(count(DISTINCT state) AS BIGINT) AS n_distinct FROM food_inspections
UNION ALL
SELECT 'zip' AS column_name, CAST(count(DISTINCT zip) AS BIGINT) AS n_distinct FROM food_inspections
UNION ALL
SELECT 'inspection_date' AS column_name, CAST(count(DISTINCT inspection_date) AS BIGINT) AS n_distinct FROM food_inspections
UNION ALL
SELECT 'inspection_type' AS column_name, CAST(count(DISTINCT inspection_type) AS BIGINT) AS n_distinct FROM food_inspections
UNION ALL
SELECT 'results' AS column_name, CAST(count(DISTINCT results) AS BIGINT) AS n_distinct FROM food_inspections
UNION ALL
SELECT 'violations' AS column_name, CAST(count(DISTINCT violations) AS BIGINT) AS n_distinct FROM food_inspections
UNION ALL
SELECT 'latitude' AS column_name, CAST(count(DISTINCT latitude) AS BIGINT) AS n_distinct FROM food_inspections
UNION ALL
SELECT 'longitude' AS column_name, CAST(count(DISTINCT longitude) AS BIGINT) AS n_distinct FROM food_inspections
UNION ALL
SELECT 'location' AS column_name, CAST(count(DISTINCT location) AS BIGINT) AS n_distinct FROM food_inspections
