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
         facility_type, address, city, state, zip, latitude, longitude, risk, inspection_date
  FROM food_inspections
), edited(k, rid, inspection_id, dba_name, aka_name, license_no, facility_type, address, city, state, zip,
          latitude, longitude, risk, inspection_date) AS (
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
    e.zip, e.latitude, e.longitude, e.risk, e.inspection_date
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
), records AS (
  SELECT DISTINCT
    CASE WHEN license_no = '0' THEN NULL
         WHEN regexp_full_match(license_no, '-?[0-9]+') THEN try_cast(license_no AS BIGINT) END AS license_no,
    CASE
      WHEN regexp_full_match(inspection_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
        try_cast(split_part(inspection_date, '/', 3) || '-' || lpad(split_part(inspection_date, '/', 1), 2, '0')
                 || '-' || lpad(split_part(inspection_date, '/', 2), 2, '0') AS DATE)
      WHEN regexp_full_match(inspection_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(inspection_date AS DATE)
    END AS inspection_date,
    inspection_id, dba_name, address,
    CASE WHEN risk = '' THEN NULL ELSE risk END AS risk
  FROM edited
  WHERE k = (SELECT coalesce(max(k), 0) FROM steps)
), keyed AS (
  SELECT *,
    upper(trim(regexp_replace(dba_name, '\s+', ' ', 'g'))) AS k_dba,
    upper(trim(regexp_replace(address, '\s+', ' ', 'g'))) AS k_addr,
    upper(trim(regexp_replace(risk, '\s+', ' ', 'g'))) AS k_risk
  FROM records WHERE license_no IS NOT NULL
), marked AS (
  SELECT *,
    row_number() OVER w = 1 AS is_first,
    lag(k_dba) OVER w AS p_dba, lag(k_addr) OVER w AS p_addr, lag(k_risk) OVER w AS p_risk
  FROM keyed
  WINDOW w AS (PARTITION BY license_no ORDER BY inspection_date ASC NULLS LAST, inspection_id ASC NULLS LAST,
               dba_name ASC NULLS LAST, address ASC NULLS LAST, risk ASC NULLS LAST)
), opens AS (
  SELECT *,
    CASE WHEN is_first THEN 'first'
         ELSE nullif(concat_ws(',',
                CASE WHEN p_dba IS DISTINCT FROM k_dba THEN 'dba_name' END,
                CASE WHEN p_addr IS DISTINCT FROM k_addr THEN 'address' END,
                CASE WHEN p_risk IS DISTINCT FROM k_risk THEN 'risk' END), '') END AS change
  FROM marked
)
SELECT license_no, inspection_id, inspection_date, dba_name, address, risk, change,
  CAST(row_number() OVER (PARTITION BY license_no ORDER BY inspection_date ASC NULLS LAST, inspection_id ASC NULLS LAST,
       dba_name ASC NULLS LAST, address ASC NULLS LAST, risk ASC NULLS LAST) AS BIGINT) AS period_no
FROM opens
WHERE change IS NOT NULL
