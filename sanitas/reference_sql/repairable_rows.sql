SELECT inspection_id, address, city, state, zip, latitude, longitude
FROM food_inspections
WHERE (city IS NULL OR zip IS NULL) AND latitude IS NOT NULL AND longitude IS NOT NULL
