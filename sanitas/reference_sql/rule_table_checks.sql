WITH RECURSIVE cells AS (
  SELECT 'dba_name' AS column_name, dba_name AS value FROM food_inspections
  UNION ALL SELECT 'aka_name' AS column_name, aka_name AS value FROM food_inspections
  UNION ALL SELECT 'license_no' AS column_name, license_no AS value FROM food_inspections
  UNION ALL SELECT 'facility_type' AS column_name, facility_type AS value FROM food_inspections
  UNION ALL SELECT 'risk' AS column_name, risk AS value FROM food_inspections
  UNION ALL SELECT 'address' AS column_name, address AS value FROM food_inspections
  UNION ALL SELECT 'city' AS column_name, city AS value FROM food_inspections
  UNION ALL SELECT 'state' AS column_name, state AS value FROM food_inspections
  UNION ALL SELECT 'zip' AS column_name, zip AS value FROM food_inspections
  UNION ALL SELECT 'inspection_type' AS column_name, inspection_type AS value FROM food_inspections
  UNION ALL SELECT 'results' AS column_name, results AS value FROM food_inspections
), counted AS (
  SELECT r.rule_id, r.step_no, r.column_name, r.from_value, r.to_value, count(c.value) AS n_rows
  FROM edit_rules r LEFT JOIN cells c ON c.column_name = r.column_name AND c.value = r.from_value
  GROUP BY ALL
), occurring AS (
  SELECT * FROM counted WHERE n_rows > 0
  UNION
  SELECT c.* FROM counted c JOIN occurring o
    ON o.column_name = c.column_name AND o.to_value = c.from_value AND o.step_no < c.step_no
), checked AS (
  SELECT c.*, c.rule_id NOT IN (SELECT rule_id FROM occurring) AS never_occurs,
         (SELECT l.rule_id FROM edit_rules l
          WHERE l.column_name = c.column_name AND l.step_no > c.step_no AND l.from_value = c.to_value
          ORDER BY l.step_no, l.rule_id LIMIT 1) AS rewritten_by
  FROM counted c
)
SELECT * FROM checked WHERE never_occurs OR rewritten_by IS NOT NULL
