WITH keys AS (
  SELECT DISTINCT address, city, state, zip FROM food_inspections
  WHERE address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
), hits AS (
  SELECT k.address, k.city, k.state, k.zip, p.point_id, p.latitude, p.longitude,
         row_number() OVER (PARTITION BY k.address, k.city, k.state, k.zip ORDER BY p.point_id) AS rn
  FROM keys k JOIN address_points p
    ON p.address = k.address AND p.city = k.city AND p.state = k.state AND (k.zip IS NULL OR p.zip = k.zip)
)
SELECT k.address, k.city, k.state, k.zip, h.point_id, h.latitude, h.longitude
FROM keys k LEFT JOIN hits h
  ON h.rn = 1 AND h.address = k.address AND h.city = k.city AND h.state = k.state
 AND h.zip IS NOT DISTINCT FROM k.zip
