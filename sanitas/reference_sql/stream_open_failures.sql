WITH won AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY inspection_id ORDER BY published_at DESC, update_id DESC) AS rn
    FROM inspection_updates
  ) WHERE rn = 1
), merged AS (
SELECT f.* FROM food_inspections f
WHERE NOT EXISTS (SELECT 1 FROM inspection_updates u WHERE u.inspection_id = f.inspection_id)
UNION ALL
SELECT inspection_id, dba_name, aka_name, license_no, facility_type, risk, address, city, state, zip,
       inspection_date, inspection_type, results, violations, latitude, longitude, location
FROM won WHERE change_type = 'upsert'
), typed AS (
  SELECT
    CASE WHEN license_no = '0' THEN NULL
         WHEN regexp_full_match(license_no, '-?[0-9]+') THEN try_cast(license_no AS BIGINT) END AS license_no,
    CASE
      WHEN regexp_full_match(inspection_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
        try_cast(split_part(inspection_date, '/', 3) || '-' || lpad(split_part(inspection_date, '/', 1), 2, '0')
                 || '-' || lpad(split_part(inspection_date, '/', 2), 2, '0') AS DATE)
      WHEN regexp_full_match(inspection_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(inspection_date AS DATE)
    END AS visited_on, results
  FROM merged
), visits AS (
  SELECT license_no, visited_on, bool_or(results = 'Fail') AS failed FROM typed
  WHERE license_no IS NOT NULL AND visited_on IS NOT NULL AND results IN ('Pass', 'Pass w/ Conditions', 'Fail')
  GROUP BY license_no, visited_on
)
SELECT license_no, min(visited_on) AS failing_since, max(visited_on) AS last_failed, count(*) AS n_visits
FROM visits v
WHERE NOT EXISTS (SELECT 1 FROM visits p WHERE p.license_no = v.license_no AND NOT p.failed AND p.visited_on >= v.visited_on)
GROUP BY license_no
