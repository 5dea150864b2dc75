WITH parsed AS (
  SELECT inspection_id, inspection_date,
    CASE
      WHEN regexp_full_match(inspection_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
        try_cast(split_part(inspection_date, '/', 3) || '-' || lpad(split_part(inspection_date, '/', 1), 2, '0')
                 || '-' || lpad(split_part(inspection_date, '/', 2), 2, '0') AS DATE)
      WHEN regexp_full_match(inspection_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(inspection_date AS DATE)
    END AS d
  FROM food_inspections
)
SELECT inspection_id, inspection_date FROM parsed WHERE inspection_date IS NOT NULL AND d IS NULL
