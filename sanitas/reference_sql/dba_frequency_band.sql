SELECT dba_name, CAST(count(*) AS BIGINT) AS n_rows
FROM food_inspections
GROUP BY dba_name
HAVING count(*) >= 100 AND count(*) < 2200
