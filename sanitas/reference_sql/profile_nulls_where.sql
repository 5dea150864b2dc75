SELECT 'location_null' AS condition, 'city' AS column_name,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS n_null
FROM food_inspections WHERE location IS NULL
UNION ALL
SELECT 'location_null', 'state', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT)
FROM food_inspections WHERE location IS NULL
UNION ALL
SELECT 'location_null', 'zip', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE zip IS NULL) AS BIGINT)
FROM food_inspections WHERE location IS NULL
UNION ALL
SELECT 'city_or_zip_null', 'location', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE location IS NULL) AS BIGINT)
FROM food_inspections WHERE city IS NULL OR zip IS NULL
