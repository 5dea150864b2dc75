-- Read back from CSV, an empty string comes back as null; every other value is unchanged.
SELECT inspection_id,
       nullif(dba_name, '') AS dba_name,
       nullif(aka_name, '') AS aka_name,
       nullif(license_no, '') AS license_no,
       nullif(facility_type, '') AS facility_type,
       nullif(risk, '') AS risk,
       nullif(address, '') AS address,
       nullif(city, '') AS city,
       nullif(state, '') AS state,
       nullif(zip, '') AS zip,
       nullif(inspection_date, '') AS inspection_date,
       nullif(inspection_type, '') AS inspection_type,
       nullif(results, '') AS results,
       nullif(violations, '') AS violations,
       latitude,
       longitude,
       nullif(location, '') AS location
FROM food_inspections
