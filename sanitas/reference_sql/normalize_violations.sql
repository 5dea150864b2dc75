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
), entries AS (
SELECT inspection_id, entry_no, CAST(id_text AS BIGINT) AS violation_id,
       nullif(regexp_replace(title, '^\s+|\s+$', '', 'g'), '') AS violation_title,
       nullif(regexp_replace(regexp_replace(comments, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS violation_comments
FROM fields
WHERE regexp_full_match(id_text, '[0-9]+') AND try_cast(id_text AS BIGINT) IS NOT NULL
)
SELECT DISTINCT violation_id, violation_title FROM entries
