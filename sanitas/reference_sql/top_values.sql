SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, city) AS INTEGER) AS rank, city, n_rows
FROM (SELECT city, CAST(count(*) AS BIGINT) AS n_rows FROM food_inspections WHERE city IS NOT NULL GROUP BY city)
ORDER BY n_rows DESC, city
LIMIT 10
