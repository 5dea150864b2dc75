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
variants AS (
  SELECT license_no, dba_name, aka_name, facility_type, address, city, state, zip, count(*) AS c
  FROM cleaned WHERE license_no IS NOT NULL
  GROUP BY license_no, dba_name, aka_name, facility_type, address, city, state, zip
), conflicts AS (
  SELECT a.license_no, a.dba_name, a.aka_name, a.facility_type, a.address, a.city, a.state, a.zip, a.c, sum(b.c) AS other
  FROM variants a JOIN variants b ON a.license_no = b.license_no
   AND ((a.dba_name <> b.dba_name) OR (a.aka_name <> b.aka_name) OR (a.facility_type <> b.facility_type)
     OR (a.address <> b.address) OR (a.city <> b.city) OR (a.state <> b.state) OR (a.zip <> b.zip))
  GROUP BY ALL
)
SELECT license_no, dba_name, aka_name, facility_type, address, city, state, zip, CAST(c * other AS BIGINT) AS n_pairs
FROM conflicts
