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
prepared AS (
  SELECT inspection_id, upper(dba_name) AS dba_name, upper(aka_name) AS aka_name, license_no, facility_type,
         upper(address) AS address, upper(city) AS city, upper(state) AS state, zip, latitude, longitude
  FROM repaired
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY license_no ORDER BY inspection_id NULLS LAST, dba_name NULLS LAST,
           aka_name NULLS LAST, facility_type NULLS LAST, address NULLS LAST, city NULLS LAST, state NULLS LAST,
           zip NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) AS rn
  FROM prepared WHERE license_no IS NOT NULL AND address IS NOT NULL AND zip IS NOT NULL
),
prepared_licensees AS (
SELECT inspection_id, dba_name, aka_name, license_no, facility_type, address, city, state, zip, latitude, longitude
FROM ranked WHERE rn = 1
),
clean_insp AS (
SELECT inspection_id,
  CASE WHEN license_no = '0' THEN NULL
       WHEN regexp_full_match(license_no, '-?[0-9]+') THEN try_cast(license_no AS BIGINT) END AS license_no,
  CASE WHEN risk = '' THEN NULL ELSE risk END AS risk,
  CASE
    WHEN regexp_full_match(inspection_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
      try_cast(split_part(inspection_date, '/', 3) || '-' || lpad(split_part(inspection_date, '/', 1), 2, '0')
               || '-' || lpad(split_part(inspection_date, '/', 2), 2, '0') AS DATE)
    WHEN regexp_full_match(inspection_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(inspection_date AS DATE)
  END AS inspection_date,
  inspection_type, results
FROM food_inspections
),
split AS (
  SELECT inspection_id, string_split(violations, '|') AS parts
  FROM food_inspections WHERE violations IS NOT NULL
), pieces AS (
  SELECT inspection_id, unnest(parts) AS piece, CAST(generate_subscripts(parts, 1) AS INTEGER) AS entry_no FROM split
), heads AS (
  SELECT inspection_id, entry_no, piece, strpos(piece, '- Comments:') AS pos FROM pieces
), parts AS (
  SELECT inspection_id, entry_no, piece,
         CASE WHEN pos > 0 THEN substr(piece, 1, pos - 1) ELSE piece END AS head,
         CASE WHEN pos > 0 THEN substr(piece, pos + 11) END AS comments
  FROM heads
), fields AS (
  SELECT inspection_id, entry_no,
         regexp_replace(CASE WHEN strpos(head, '.') > 0 THEN substr(head, 1, strpos(head, '.') - 1) ELSE head END,
                        '^\s+|\s+$', '', 'g') AS id_text,
         CASE WHEN strpos(head, '.') > 0 THEN substr(head, strpos(head, '.') + 1) END AS title,
         comments
  FROM parts
), entries AS (
SELECT inspection_id, entry_no, CAST(id_text AS BIGINT) AS violation_id,
       nullif(regexp_replace(title, '^\s+|\s+$', '', 'g'), '') AS violation_title,
       nullif(regexp_replace(regexp_replace(comments, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS violation_comments
FROM fields
WHERE regexp_full_match(id_text, '[0-9]+') AND try_cast(id_text AS BIGINT) IS NOT NULL
)
, ranked_entries AS (
  SELECT *, rank() OVER (ORDER BY inspection_id, entry_no, violation_id, violation_comments NULLS LAST) - 1 AS idx
  FROM entries
),
indexed_citations AS (
SELECT CAST(min(idx) AS BIGINT) AS index, inspection_id, violation_id, violation_comments
FROM ranked_entries GROUP BY inspection_id, violation_id, violation_comments
),
lenient_locations AS (
  SELECT address, city, state, zip, latitude, longitude FROM (
    SELECT upper(address) AS address, upper(city) AS city, upper(state) AS state, zip, latitude, longitude,
           row_number() OVER (PARTITION BY upper(address), upper(city), upper(state), zip
                              ORDER BY inspection_id NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) AS rn
    FROM repaired
    WHERE address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND zip IS NOT NULL
  ) WHERE rn = 1
), lenient_inspections_in AS (
  SELECT DISTINCT * FROM clean_insp
), codes AS (
  SELECT DISTINCT violation_id FROM entries
), lenient_citations AS (
  SELECT * FROM indexed_citations
  WHERE inspection_id IN (SELECT inspection_id FROM lenient_inspections_in)
    AND violation_id IN (SELECT violation_id FROM codes)
), lenient_licensees AS (
  SELECT p.* FROM prepared_licensees p
  WHERE EXISTS (SELECT 1 FROM lenient_locations l WHERE l.address = p.address AND l.city = p.city
                AND l.state = p.state AND l.zip = p.zip)
), lenient_inspections AS (
  SELECT * FROM lenient_inspections_in WHERE license_no IN (SELECT license_no FROM prepared_licensees)
), pairs AS (
  SELECT DISTINCT violation_id, violation_title FROM entries
), located AS (
  SELECT i.*, c.dba_name, c.address AS lic_address
  FROM lenient_inspections i
  JOIN lenient_licensees c ON c.license_no = i.license_no
  JOIN lenient_locations l ON l.address = c.address AND l.city = c.city AND l.state = c.state AND l.zip = c.zip
  WHERE l.latitude BETWEEN 41.9754 AND 42.0034 AND l.longitude BETWEEN -87.8173 AND -87.7284
), cite_counts AS (
  SELECT inspection_id, count(*) AS n FROM lenient_citations GROUP BY inspection_id
),
c_licensees AS (
  SELECT * FROM prepared_licensees p WHERE EXISTS (SELECT 1 FROM lenient_locations l WHERE l.address = p.address
    AND l.city = p.city AND l.state = p.state AND l.zip = p.zip)
), c_inspections AS (
  SELECT * FROM lenient_inspections_in WHERE license_no IN (SELECT license_no FROM c_licensees)
), c_citations AS (
  SELECT * FROM indexed_citations WHERE inspection_id IN (SELECT inspection_id FROM c_inspections)
    AND violation_id IN (SELECT violation_id FROM pairs)
)
SELECT 'locations' AS table_name, (SELECT count(*) FROM lenient_locations) AS n_before,
       (SELECT count(*) FROM lenient_locations) AS n_after
UNION ALL SELECT 'licensees', (SELECT count(*) FROM prepared_licensees), (SELECT count(*) FROM c_licensees)
UNION ALL SELECT 'inspections', (SELECT count(*) FROM lenient_inspections_in), (SELECT count(*) FROM c_inspections)
UNION ALL SELECT 'citations', (SELECT count(*) FROM indexed_citations), (SELECT count(*) FROM c_citations)
UNION ALL SELECT 'violations', (SELECT count(*) FROM pairs), (SELECT count(*) FROM pairs)
