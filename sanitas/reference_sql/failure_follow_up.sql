WITH inspections AS (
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
), dated AS (
  SELECT DISTINCT * FROM inspections WHERE license_no IS NOT NULL AND inspection_date IS NOT NULL
), passes AS (
  SELECT * FROM dated WHERE results IN ('Pass', 'Pass w/ Conditions')
), fails AS (
  SELECT row_number() OVER () AS row_no, * FROM dated WHERE results = 'Fail'
), next_pass AS (
  SELECT f.row_no, f.inspection_id, f.license_no, f.inspection_date AS failed_on,
         p.inspection_id AS passed_id, p.inspection_date AS passed_on
  FROM fails f LEFT JOIN passes p ON p.license_no = f.license_no AND p.inspection_date > f.inspection_date
  QUALIFY row_number() OVER (PARTITION BY f.row_no ORDER BY p.inspection_date, p.inspection_id) = 1
)
SELECT n.inspection_id, n.license_no, n.failed_on, n.passed_id, n.passed_on,
       CAST(n.passed_on - n.failed_on AS INTEGER) AS days_to_pass, count(f.row_no) AS n_more_failures
FROM next_pass n LEFT JOIN fails f
  ON f.license_no = n.license_no AND f.inspection_date > n.failed_on
 AND (n.passed_on IS NULL OR f.inspection_date < n.passed_on)
GROUP BY n.row_no, n.inspection_id, n.license_no, n.failed_on, n.passed_id, n.passed_on
