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
