-- Keyword labels for every version when any version gets one, else the job-code lookup rows.
WITH v AS (
  SELECT work_order_id, updated_at, job_code, lower(regexp_replace(job_description, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS text FROM work_orders
  QUALIFY row_number() OVER (PARTITION BY work_order_id, updated_at) = 1
), r AS (
  SELECT rule_order, lower(regexp_replace(keyword, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS needle FROM keyword_rules
), hit AS (
  SELECT v.work_order_id, v.updated_at, min(r.rule_order) AS rule_order
  FROM v JOIN r ON r.needle IS NOT NULL AND r.needle <> '' AND contains(v.text, r.needle)
  GROUP BY 1, 2
), kw AS (
  SELECT v.work_order_id, v.updated_at, k.subsystem
  FROM v LEFT JOIN hit USING (work_order_id, updated_at)
  LEFT JOIN keyword_rules k ON k.rule_order = hit.rule_order
), use_kw AS (SELECT count(subsystem) > 0 AS yes FROM kw)
SELECT work_order_id, updated_at, subsystem, 'keyword' AS source FROM kw WHERE (SELECT yes FROM use_kw)
UNION ALL
SELECT v.work_order_id, v.updated_at, l.subsystem, 'lookup' AS source
FROM v LEFT JOIN subsystem_lookup l ON v.job_code IS NOT DISTINCT FROM l.job_code
WHERE NOT (SELECT yes FROM use_kw)
