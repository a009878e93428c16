-- Versions that cannot feed training, with the first reason that applies.
WITH v AS (SELECT *, lower(regexp_replace(job_description, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS text FROM (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY work_order_id, updated_at) = 1)), r AS (SELECT rule_order, lower(regexp_replace(keyword, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS needle FROM keyword_rules),
hit AS (
  SELECT v.work_order_id, v.updated_at, min(r.rule_order) AS rule_order
  FROM v JOIN r ON r.needle IS NOT NULL AND r.needle <> '' AND contains(v.text, r.needle) GROUP BY 1, 2
), lab AS (
  SELECT v.*, k.subsystem FROM v LEFT JOIN hit USING (work_order_id, updated_at) LEFT JOIN keyword_rules k ON k.rule_order = hit.rule_order
), reasons AS (
  SELECT work_order_id, updated_at,
    CASE WHEN job_open_date IS NULL THEN 'no_date'
         WHEN isnan(labor_cost) OR isinf(labor_cost) OR isnan(part_cost) OR isinf(part_cost) OR isnan(other_cost) OR isinf(other_cost) THEN 'non_finite_cost'
         WHEN subsystem IS NULL THEN 'no_subsystem' END AS reason
  FROM lab
)
SELECT * FROM reasons WHERE reason IS NOT NULL
