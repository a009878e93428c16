-- Kaplan-Meier estimate of the days between repairs of one subsystem on one bus.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY updated_at DESC) = 1), c AS (SELECT *, lower(regexp_replace(job_description, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS text FROM cur), r AS (SELECT rule_order, lower(regexp_replace(keyword, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS needle FROM keyword_rules),
hit AS (
  SELECT c.work_order_id, min(r.rule_order) AS rule_order
  FROM c JOIN r ON r.needle IS NOT NULL AND r.needle <> '' AND contains(c.text, r.needle) GROUP BY 1
), kw AS (
  SELECT c.*, k.subsystem, k.system FROM c LEFT JOIN hit USING (work_order_id) LEFT JOIN keyword_rules k ON k.rule_order = hit.rule_order
), d AS (
  SELECT DISTINCT subsystem, unit_number, CAST(job_open_date AS DATE) AS day FROM kw
  WHERE subsystem IS NOT NULL AND unit_number IS NOT NULL AND job_open_date IS NOT NULL
), w AS (
  SELECT a.subsystem, a.unit_number, a.day, (SELECT min(b.day) FROM d b WHERE b.subsystem = a.subsystem AND b.unit_number = a.unit_number AND b.day > a.day) AS next FROM d a
), l AS (
  SELECT subsystem, CAST(coalesce(next, (SELECT max(day) FROM d)) - day AS INTEGER) AS days, next IS NOT NULL AS ended FROM w
), e AS (SELECT subsystem, days, count(*) AS repairs FROM l WHERE ended GROUP BY 1, 2),
risk AS (SELECT e.subsystem, e.days, e.repairs, count(*) AS at_risk FROM e JOIN l ON l.subsystem = e.subsystem AND l.days >= e.days GROUP BY 1, 2, 3)
SELECT subsystem, days, at_risk, repairs,
       (SELECT product(1 - p.repairs / p.at_risk) FROM risk p WHERE p.subsystem = risk.subsystem AND p.days <= risk.days) AS survival
FROM risk
