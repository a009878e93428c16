-- Keyword label against the smallest lookup label of the job code, per current order.
WITH cur AS (
  SELECT work_order_id, job_code, lower(regexp_replace(job_description, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS text FROM work_orders
  QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY updated_at DESC) = 1
), r AS (SELECT rule_order, lower(regexp_replace(keyword, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS needle FROM keyword_rules),
hit AS (
  SELECT cur.work_order_id, min(r.rule_order) AS rule_order
  FROM cur JOIN r ON r.needle IS NOT NULL AND r.needle <> '' AND contains(cur.text, r.needle) GROUP BY 1
), lk AS (SELECT job_code, min(subsystem) AS lookup_subsystem FROM subsystem_lookup WHERE job_code IS NOT NULL GROUP BY 1),
pairs AS (
  SELECT k.subsystem AS keyword_subsystem, lk.lookup_subsystem
  FROM cur LEFT JOIN hit USING (work_order_id) LEFT JOIN keyword_rules k ON k.rule_order = hit.rule_order
  LEFT JOIN lk ON lk.job_code = cur.job_code
)
SELECT keyword_subsystem, lookup_subsystem, count(*) AS orders,
       coalesce(keyword_subsystem = lookup_subsystem, false) AS agree
FROM pairs GROUP BY 1, 2
