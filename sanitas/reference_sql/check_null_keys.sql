SELECT inspection_id, address, city, state, zip
FROM food_inspections
WHERE address IS NULL OR city IS NULL OR state IS NULL OR zip IS NULL
