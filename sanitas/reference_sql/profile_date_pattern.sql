SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(inspection_date) AS BIGINT) AS n_non_null,
       CAST(count(*) FILTER (WHERE regexp_full_match(inspection_date,
         '(0?[1-9]|1[012])/(0?[1-9]|[12][0-9]|3[01])/[0-9]{4}')) AS BIGINT) AS n_matching
FROM food_inspections
