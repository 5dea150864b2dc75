SELECT inspection_id, license_no, risk, inspection_date, inspection_type, results FROM food_inspections
