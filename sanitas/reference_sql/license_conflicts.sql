WITH RECURSIVE rules AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY step_no, column_name, from_value ORDER BY rule_id) AS pick
    FROM edit_rules
  ) WHERE pick = 1
), steps AS (
  SELECT step_no, CAST(row_number() OVER (ORDER BY step_no) AS INTEGER) AS k
  FROM (SELECT DISTINCT step_no FROM rules)
), ranked_rules AS (
  SELECT r.*, s.k FROM rules r JOIN steps s USING (step_no)
), base AS (
  SELECT CAST(row_number() OVER () AS BIGINT) AS rid, inspection_id, dba_name, aka_name, license_no,
         facility_type, address, city, state, zip, latitude, longitude
  FROM food_inspections
), edited(k, rid, inspection_id, dba_name, aka_name, license_no, facility_type, address, city, state, zip,
          latitude, longitude) AS (
  SELECT 0, * FROM base
  UNION ALL
  SELECT e.k + 1, e.rid, e.inspection_id,
    CASE WHEN rd.from_value IS NOT NULL AND (rd.gate_column IS NULL OR (
           (CASE rd.gate_column WHEN 'dba_name' THEN e.n_dba WHEN 'aka_name' THEN e.n_aka
                                WHEN 'city' THEN e.n_city WHEN 'state' THEN e.n_state END) >= coalesce(rd.gate_min, -1)
       AND (CASE rd.gate_column WHEN 'dba_name' THEN e.n_dba WHEN 'aka_name' THEN e.n_aka
                                WHEN 'city' THEN e.n_city WHEN 'state' THEN e.n_state END) < coalesce(rd.gate_max, 9223372036854775807)))
         THEN rd.to_value ELSE e.dba_name END,
    CASE WHEN ra.from_value IS NOT NULL AND (ra.gate_column IS NULL OR (
           (CASE ra.gate_column WHEN 'dba_name' THEN e.n_dba WHEN 'aka_name' THEN e.n_aka
                                WHEN 'city' THEN e.n_city WHEN 'state' THEN e.n_state END) >= coalesce(ra.gate_min, -1)
       AND (CASE ra.gate_column WHEN 'dba_name' THEN e.n_dba WHEN 'aka_name' THEN e.n_aka
                                WHEN 'city' THEN e.n_city WHEN 'state' THEN e.n_state END) < coalesce(ra.gate_max, 9223372036854775807)))
         THEN ra.to_value ELSE e.aka_name END,
    e.license_no, e.facility_type, e.address,
    CASE WHEN rc.from_value IS NOT NULL AND (rc.gate_column IS NULL OR (
           (CASE rc.gate_column WHEN 'dba_name' THEN e.n_dba WHEN 'aka_name' THEN e.n_aka
                                WHEN 'city' THEN e.n_city WHEN 'state' THEN e.n_state END) >= coalesce(rc.gate_min, -1)
       AND (CASE rc.gate_column WHEN 'dba_name' THEN e.n_dba WHEN 'aka_name' THEN e.n_aka
                                WHEN 'city' THEN e.n_city WHEN 'state' THEN e.n_state END) < coalesce(rc.gate_max, 9223372036854775807)))
         THEN rc.to_value ELSE e.city END,
    CASE WHEN rs.from_value IS NOT NULL AND (rs.gate_column IS NULL OR (
           (CASE rs.gate_column WHEN 'dba_name' THEN e.n_dba WHEN 'aka_name' THEN e.n_aka
                                WHEN 'city' THEN e.n_city WHEN 'state' THEN e.n_state END) >= coalesce(rs.gate_min, -1)
       AND (CASE rs.gate_column WHEN 'dba_name' THEN e.n_dba WHEN 'aka_name' THEN e.n_aka
                                WHEN 'city' THEN e.n_city WHEN 'state' THEN e.n_state END) < coalesce(rs.gate_max, 9223372036854775807)))
         THEN rs.to_value ELSE e.state END,
    e.zip, e.latitude, e.longitude
  FROM (
    SELECT *, count(*) OVER (PARTITION BY dba_name) AS n_dba, count(*) OVER (PARTITION BY aka_name) AS n_aka,
           count(*) OVER (PARTITION BY city) AS n_city, count(*) OVER (PARTITION BY state) AS n_state
    FROM edited
  ) e
  LEFT JOIN ranked_rules rd ON rd.k = e.k + 1 AND rd.column_name = 'dba_name' AND rd.from_value = e.dba_name
  LEFT JOIN ranked_rules ra ON ra.k = e.k + 1 AND ra.column_name = 'aka_name' AND ra.from_value = e.aka_name
  LEFT JOIN ranked_rules rc ON rc.k = e.k + 1 AND rc.column_name = 'city' AND rc.from_value = e.city
  LEFT JOIN ranked_rules rs ON rs.k = e.k + 1 AND rs.column_name = 'state' AND rs.from_value = e.state
  WHERE e.k < (SELECT max(k) FROM steps)
),
cleaned AS (
SELECT inspection_id, dba_name, aka_name,
  CASE WHEN license_no = '0' THEN NULL
       WHEN regexp_full_match(license_no, '-?[0-9]+') THEN try_cast(license_no AS BIGINT) END AS license_no,
  facility_type, address, city,
  CASE WHEN state IS NULL OR state = '' THEN 'IL' ELSE state END AS state,
  zip, latitude, longitude
FROM edited
WHERE k = (SELECT coalesce(max(k), 0) FROM steps)
),
lic_rows AS (
  SELECT row_number() OVER () AS rid, inspection_id, dba_name, aka_name, license_no, facility_type,
         address, city, state, zip, latitude, longitude
  FROM cleaned
), fwd AS (
  SELECT r.rid, p.latitude AS plat, p.longitude AS plon,
         row_number() OVER (PARTITION BY r.rid ORDER BY p.point_id) AS rn
  FROM lic_rows r JOIN address_points p
    ON p.address = r.address AND p.city = r.city AND p.state = r.state AND (r.zip IS NULL OR p.zip = r.zip)
  WHERE r.latitude IS NULL OR r.longitude IS NULL
), filled AS (
  SELECT r.rid, r.inspection_id, r.dba_name, r.aka_name, r.license_no, r.facility_type, r.address, r.city,
         r.state, r.zip, coalesce(r.latitude, f.plat) AS latitude, coalesce(r.longitude, f.plon) AS longitude
  FROM lic_rows r LEFT JOIN fwd f ON f.rid = r.rid AND f.rn = 1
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
),
repaired AS (
SELECT x.inspection_id, x.dba_name, x.aka_name, x.license_no, x.facility_type, x.address,
       coalesce(x.city, v.pcity) AS city, x.state, coalesce(x.zip, v.pzip) AS zip, x.latitude, x.longitude
FROM filled x LEFT JOIN rev v ON v.rid = x.rid AND v.rn = 1
),
lic_variants AS (
  SELECT DISTINCT license_no, dba_name, aka_name, facility_type, address, city, state, zip
  FROM repaired WHERE license_no IS NOT NULL
), strict_licensees AS (
  SELECT v.* FROM lic_variants v
  JOIN (SELECT license_no FROM lic_variants GROUP BY license_no HAVING count(*) = 1) one USING (license_no)
  WHERE coalesce(length(v.address) > 0 AND length(v.city) > 0 AND length(v.state) > 0 AND length(v.zip) > 0, false)
),
dropped AS (
  SELECT * FROM repaired WHERE license_no IS NOT NULL AND license_no NOT IN (SELECT license_no FROM strict_licensees)
), per_license AS (
  SELECT license_no, CAST(count(*) AS BIGINT) AS n_rows,
    list_filter([
      CASE WHEN count(DISTINCT dba_name) + max(CASE WHEN dba_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'dba_name' END,
      CASE WHEN count(DISTINCT aka_name) + max(CASE WHEN aka_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'aka_name' END,
      CASE WHEN count(DISTINCT facility_type) + max(CASE WHEN facility_type IS NULL THEN 1 ELSE 0 END) > 1 THEN 'facility_type' END,
      CASE WHEN count(DISTINCT address) + max(CASE WHEN address IS NULL THEN 1 ELSE 0 END) > 1 THEN 'address' END,
      CASE WHEN count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) > 1 THEN 'city' END,
      CASE WHEN count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) > 1 THEN 'state' END,
      CASE WHEN count(DISTINCT zip) + max(CASE WHEN zip IS NULL THEN 1 ELSE 0 END) > 1 THEN 'zip' END
    ], lambda x: x IS NOT NULL) AS conflicting_columns
  FROM dropped GROUP BY license_no
)
SELECT license_no, n_rows, conflicting_columns, len(conflicting_columns) = 0 AS incomplete FROM per_license
