WITH rows AS (
  SELECT row_number() OVER () AS rid, inspection_id, dba_name, aka_name, license_no, facility_type,
         address, city, state, zip, latitude, longitude
  FROM food_inspections
), fwd AS (
  SELECT r.rid, p.latitude AS plat, p.longitude AS plon,
         row_number() OVER (PARTITION BY r.rid ORDER BY p.point_id) AS rn
  FROM rows r JOIN address_points p
    ON p.address = r.address AND p.city = r.city AND p.state = r.state AND (r.zip IS NULL OR p.zip = r.zip)
  WHERE r.latitude IS NULL OR r.longitude IS NULL
), filled AS (
  SELECT r.rid, r.inspection_id, r.dba_name, r.aka_name, r.license_no, r.facility_type, r.address, r.city,
         r.state, r.zip, coalesce(r.latitude, f.plat) AS latitude, coalesce(r.longitude, f.plon) AS longitude
  FROM rows r LEFT JOIN fwd f ON f.rid = r.rid AND f.rn = 1
), rev AS (
  SELECT x.rid, p.city AS pcity, p.zip AS pzip,
         row_number() OVER (PARTITION BY x.rid ORDER BY
           2 * 6371008.8 * asin(sqrt(least(1.0,
             pow(sin(radians(p.latitude - x.latitude) / 2), 2)
             + cos(radians(x.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - x.longitude) / 2), 2)))),
           p.point_id) AS rn
  FROM filled x JOIN address_points p
    ON abs(p.latitude - x.latitude) < 0.01 AND abs(p.longitude - x.longitude) < 0.02
  WHERE (x.city IS NULL OR x.zip IS NULL) AND x.latitude IS NOT NULL AND x.longitude IS NOT NULL
    AND 2 * 6371008.8 * asin(sqrt(least(1.0,
             pow(sin(radians(p.latitude - x.latitude) / 2), 2)
             + cos(radians(x.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - x.longitude) / 2), 2))))
        <= 5.0
), repaired AS (
  SELECT x.inspection_id, x.dba_name, x.aka_name, x.license_no, x.facility_type, x.address,
       coalesce(x.city, v.pcity) AS city, x.state, coalesce(x.zip, v.pzip) AS zip, x.latitude, x.longitude
FROM filled x LEFT JOIN rev v ON v.rid = x.rid AND v.rn = 1
)
SELECT 'inspection_id' AS column_name, CAST((SELECT count(*) FROM food_inspections) AS BIGINT) AS n_rows, CAST((SELECT count(inspection_id) FROM food_inspections) AS BIGINT) AS n_before, CAST((SELECT count(inspection_id) FROM repaired) AS BIGINT) AS n_after
UNION ALL
SELECT 'dba_name' AS column_name, CAST((SELECT count(*) FROM food_inspections) AS BIGINT) AS n_rows, CAST((SELECT count(dba_name) FROM food_inspections) AS BIGINT) AS n_before, CAST((SELECT count(dba_name) FROM repaired) AS BIGINT) AS n_after
UNION ALL
SELECT 'aka_name' AS column_name, CAST((SELECT count(*) FROM food_inspections) AS BIGINT) AS n_rows, CAST((SELECT count(aka_name) FROM food_inspections) AS BIGINT) AS n_before, CAST((SELECT count(aka_name) FROM repaired) AS BIGINT) AS n_after
UNION ALL
SELECT 'license_no' AS column_name, CAST((SELECT count(*) FROM food_inspections) AS BIGINT) AS n_rows, CAST((SELECT count(license_no) FROM food_inspections) AS BIGINT) AS n_before, CAST((SELECT count(license_no) FROM repaired) AS BIGINT) AS n_after
UNION ALL
SELECT 'facility_type' AS column_name, CAST((SELECT count(*) FROM food_inspections) AS BIGINT) AS n_rows, CAST((SELECT count(facility_type) FROM food_inspections) AS BIGINT) AS n_before, CAST((SELECT count(facility_type) FROM repaired) AS BIGINT) AS n_after
UNION ALL
SELECT 'address' AS column_name, CAST((SELECT count(*) FROM food_inspections) AS BIGINT) AS n_rows, CAST((SELECT count(address) FROM food_inspections) AS BIGINT) AS n_before, CAST((SELECT count(address) FROM repaired) AS BIGINT) AS n_after
UNION ALL
SELECT 'city' AS column_name, CAST((SELECT count(*) FROM food_inspections) AS BIGINT) AS n_rows, CAST((SELECT count(city) FROM food_inspections) AS BIGINT) AS n_before, CAST((SELECT count(city) FROM repaired) AS BIGINT) AS n_after
UNION ALL
SELECT 'state' AS column_name, CAST((SELECT count(*) FROM food_inspections) AS BIGINT) AS n_rows, CAST((SELECT count(state) FROM food_inspections) AS BIGINT) AS n_before, CAST((SELECT count(state) FROM repaired) AS BIGINT) AS n_after
UNION ALL
SELECT 'zip' AS column_name, CAST((SELECT count(*) FROM food_inspections) AS BIGINT) AS n_rows, CAST((SELECT count(zip) FROM food_inspections) AS BIGINT) AS n_before, CAST((SELECT count(zip) FROM repaired) AS BIGINT) AS n_after
UNION ALL
SELECT 'latitude' AS column_name, CAST((SELECT count(*) FROM food_inspections) AS BIGINT) AS n_rows, CAST((SELECT count(latitude) FROM food_inspections) AS BIGINT) AS n_before, CAST((SELECT count(latitude) FROM repaired) AS BIGINT) AS n_after
UNION ALL
SELECT 'longitude' AS column_name, CAST((SELECT count(*) FROM food_inspections) AS BIGINT) AS n_rows, CAST((SELECT count(longitude) FROM food_inspections) AS BIGINT) AS n_before, CAST((SELECT count(longitude) FROM repaired) AS BIGINT) AS n_after
