SELECT f.address, f.city, f.state, f.zip, CAST(count(*) AS BIGINT) AS n_rows
FROM food_inspections f
WHERE NOT EXISTS (
  SELECT 1 FROM address_points p
  WHERE p.address = f.address AND p.city = f.city AND p.state = f.state AND p.zip = f.zip)
GROUP BY f.address, f.city, f.state, f.zip
