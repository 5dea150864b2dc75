SELECT address || ' ' || city || ' ' || state || ' ' || coalesce(zip, '0') AS query_address,
       CAST(count(*) AS BIGINT) AS n_rows
FROM food_inspections
WHERE (latitude IS NULL OR longitude IS NULL)
  AND address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
GROUP BY 1
