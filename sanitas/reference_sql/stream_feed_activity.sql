WITH ev AS (
  SELECT DISTINCT ON (update_id) update_id, inspection_id, change_type, inspection_date,
         CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM inspection_updates
), dated AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(inspection_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
        try_cast(split_part(inspection_date, '/', 3) || '-' || lpad(split_part(inspection_date, '/', 1), 2, '0')
                 || '-' || lpad(split_part(inspection_date, '/', 2), 2, '0') AS DATE)
      WHEN regexp_full_match(inspection_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(inspection_date AS DATE)
    END AS d
  FROM ev
)
SELECT day, change_type, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(DISTINCT inspection_id) AS BIGINT) AS n_inspections,
       CAST(count(*) FILTER (WHERE d IS NOT NULL AND day - d > 30) AS BIGINT) AS n_late
FROM dated
GROUP BY day, change_type
