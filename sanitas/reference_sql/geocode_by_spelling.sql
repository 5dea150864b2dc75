WITH found AS (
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
), missed AS (
  SELECT address, city, state, zip, regexp_replace(regexp_replace(upper(address), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS text FROM found WHERE point_id IS NULL
), known AS (
  SELECT *, regexp_replace(regexp_replace(upper(address), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS text FROM address_points
), candidates AS (
  SELECT m.address, m.city, m.state, m.zip, k.point_id, k.latitude, k.longitude, levenshtein(m.text, k.text) AS distance
  FROM missed m JOIN known k ON k.zip = left(m.zip, 5)
   AND regexp_extract(m.text, '^[0-9]+') = regexp_extract(k.text, '^[0-9]+') AND regexp_extract(k.text, '^[0-9]+') <> ''
  WHERE levenshtein(m.text, k.text) <= 2
  QUALIFY row_number() OVER (PARTITION BY m.address, m.city, m.state, m.zip ORDER BY distance, k.point_id) = 1
)
SELECT m.address, m.city, m.state, m.zip, c.point_id, c.latitude, c.longitude, CAST(c.distance AS INTEGER) AS distance
FROM missed m LEFT JOIN candidates c ON c.address = m.address AND c.city = m.city AND c.state = m.state AND c.zip = m.zip
