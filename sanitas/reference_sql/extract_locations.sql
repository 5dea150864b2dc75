SELECT address, city, state, zip, latitude, longitude
FROM (
  SELECT address, city, state, zip, latitude, longitude,
         row_number() OVER (PARTITION BY address, city, state, zip
                            ORDER BY inspection_id NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) AS rn
  FROM food_inspections
) WHERE rn = 1
