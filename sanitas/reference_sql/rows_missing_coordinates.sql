SELECT inspection_id, address, city, state, zip, latitude, longitude
FROM food_inspections
WHERE latitude IS NULL OR longitude IS NULL
