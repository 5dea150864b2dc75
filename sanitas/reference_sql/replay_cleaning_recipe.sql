WITH cleaned AS (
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
), raw AS (
  SELECT count(*) AS n, count(inspection_id) AS ids, count(license_no) AS licenses,
         count(*) FILTER (WHERE license_no = '0') AS zeros, count(*) FILTER (WHERE risk IS NULL OR risk = '') AS no_risk,
         count(*) FILTER (WHERE risk = '') AS empty_risk, count(inspection_date) AS dates FROM food_inspections
), done AS (
  SELECT count(license_no) AS licenses, count(risk) AS risks, count(inspection_date) AS dates FROM cleaned
)
SELECT 1 AS step_no, 'inspection_id' AS column_name, n AS n_selected, 0 AS n_nulled, ids AS n_values FROM raw
UNION ALL SELECT 2, 'license_no', zeros, zeros, licenses - zeros FROM raw
UNION ALL SELECT 3, 'license_no', n, r.licenses - zeros - d.licenses, d.licenses FROM raw r, done d
UNION ALL SELECT 4, 'risk', no_risk, empty_risk, d.risks FROM raw r, done d
UNION ALL SELECT 5, 'inspection_date', n, r.dates - d.dates, d.dates FROM raw r, done d
UNION ALL SELECT 6, 'inspection_date', n, 0, d.dates FROM raw r, done d
UNION ALL SELECT 7, 'inspection_date', n, 0, d.dates FROM raw r, done d
