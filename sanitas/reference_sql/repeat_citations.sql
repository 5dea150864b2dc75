WITH inspections AS (
  SELECT inspection_id,
    CASE WHEN license_no = '0' THEN NULL
         WHEN regexp_full_match(license_no, '-?[0-9]+') THEN try_cast(license_no AS BIGINT) END AS license_no,
    CASE WHEN risk = '' THEN NULL ELSE risk END AS risk,
    CASE
      WHEN regexp_full_match(inspection_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
        try_cast(split_part(inspection_date, '/', 3) || '-' || lpad(split_part(inspection_date, '/', 1), 2, '0')
                 || '-' || lpad(split_part(inspection_date, '/', 2), 2, '0') AS DATE)
      WHEN regexp_full_match(inspection_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(inspection_date AS DATE)
    END AS inspection_date,
    inspection_type, results
  FROM food_inspections
), entries AS (
  WITH split AS (
    SELECT inspection_id, string_split(violations, '|') AS parts
    FROM food_inspections WHERE violations IS NOT NULL
  ), pieces AS (
    SELECT inspection_id, unnest(parts) AS piece, CAST(generate_subscripts(parts, 1) AS INTEGER) AS entry_no FROM split
  ), heads AS (
    SELECT inspection_id, entry_no, piece, strpos(piece, '- Comments:') AS pos FROM pieces
  ), parts AS (
    SELECT inspection_id, entry_no, piece,
           CASE WHEN pos > 0 THEN substr(piece, 1, pos - 1) ELSE piece END AS head,
           CASE WHEN pos > 0 THEN substr(piece, pos + 11) END AS comments
    FROM heads
  ), fields AS (
    SELECT inspection_id, entry_no,
           regexp_replace(CASE WHEN strpos(head, '.') > 0 THEN substr(head, 1, strpos(head, '.') - 1) ELSE head END,
                          '^\s+|\s+$', '', 'g') AS id_text,
           CASE WHEN strpos(head, '.') > 0 THEN substr(head, strpos(head, '.') + 1) END AS title,
           comments
    FROM parts
  )
  SELECT inspection_id, entry_no, CAST(id_text AS BIGINT) AS violation_id,
         nullif(regexp_replace(title, '^\s+|\s+$', '', 'g'), '') AS violation_title,
         nullif(regexp_replace(regexp_replace(comments, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS violation_comments
  FROM fields
  WHERE regexp_full_match(id_text, '[0-9]+') AND try_cast(id_text AS BIGINT) IS NOT NULL
), dated AS (
  SELECT DISTINCT inspection_id, license_no, inspection_date FROM inspections
  WHERE license_no IS NOT NULL AND inspection_date IS NOT NULL AND results IN ('Pass', 'Pass w/ Conditions', 'Fail')
), visits AS (
  SELECT license_no, inspection_date, lag(inspection_date) OVER (PARTITION BY license_no ORDER BY inspection_date) AS previous
  FROM (SELECT DISTINCT license_no, inspection_date FROM dated)
), cited AS (
  SELECT DISTINCT d.license_no, e.violation_id, d.inspection_date FROM dated d JOIN entries e USING (inspection_id)
), marked AS (
  SELECT c.*, c2.inspection_date IS NULL AS starts
  FROM cited c JOIN visits v USING (license_no, inspection_date)
  LEFT JOIN cited c2 ON c2.license_no = c.license_no AND c2.violation_id = c.violation_id AND c2.inspection_date = v.previous
), runs AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY license_no, violation_id ORDER BY inspection_date) AS run FROM marked
)
SELECT license_no, violation_id, min(inspection_date) AS first_date, max(inspection_date) AS last_date, count(*) AS n_visits
FROM runs GROUP BY license_no, violation_id, run HAVING count(*) >= 2
