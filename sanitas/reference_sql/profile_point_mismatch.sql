WITH complete AS (
  SELECT * FROM food_inspections
  WHERE inspection_id IS NOT NULL AND dba_name IS NOT NULL AND aka_name IS NOT NULL AND license_no IS NOT NULL
    AND facility_type IS NOT NULL AND risk IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL
    AND state IS NOT NULL AND zip IS NOT NULL AND inspection_date IS NOT NULL AND inspection_type IS NOT NULL
    AND results IS NOT NULL AND violations IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND location IS NOT NULL
), parsed AS (
  SELECT latitude, longitude, string_split(replace(replace(location, '(', ''), ')', ''), ',') AS parts FROM complete
), nums AS (
  SELECT latitude, longitude,
    CASE WHEN len(parts) = 2 THEN try_cast(trim(parts[1]) AS DOUBLE) END AS a,
    CASE WHEN len(parts) = 2 THEN try_cast(trim(parts[2]) AS DOUBLE) END AS b
  FROM parsed
)
SELECT CAST(count(*) AS BIGINT) AS n_complete,
       CAST(count(*) FILTER (WHERE a IS NULL OR b IS NULL OR round(a, 7) <> round(latitude, 7)
                              OR round(b, 7) <> round(longitude, 7)) AS BIGINT) AS n_mismatch
FROM nums
