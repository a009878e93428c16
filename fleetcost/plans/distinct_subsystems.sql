-- Distinct non-null subsystems of the prepared table in code-point order, with their rows.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY updated_at DESC) = 1), c AS (SELECT *, lower(regexp_replace(job_description, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS text FROM cur), r AS (SELECT rule_order, lower(regexp_replace(keyword, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS needle FROM keyword_rules),
hit AS (
  SELECT c.work_order_id, min(r.rule_order) AS rule_order
  FROM c JOIN r ON r.needle IS NOT NULL AND r.needle <> '' AND contains(c.text, r.needle) GROUP BY 1
), kw AS (
  SELECT c.*, k.subsystem, k.system FROM c LEFT JOIN hit USING (work_order_id) LEFT JOIN keyword_rules k ON k.rule_order = hit.rule_order
), use_kw AS (SELECT count(subsystem) > 0 AS yes FROM kw),
labelled AS (
  SELECT * FROM kw WHERE (SELECT yes FROM use_kw)
  UNION ALL
  SELECT c.*, l.subsystem, l.system FROM c LEFT JOIN subsystem_lookup l ON c.job_code IS NOT DISTINCT FROM l.job_code
  WHERE NOT (SELECT yes FROM use_kw)
), s AS (SELECT *, coalesce(contains(lower(job_reason), 'warranty'), false) AS is_corrective, (CASE WHEN labor_cost IS NULL OR isnan(labor_cost) THEN 0.0 ELSE labor_cost END) AS _labour, (CASE WHEN part_cost IS NULL OR isnan(part_cost) THEN 0.0 ELSE part_cost END) + (CASE WHEN other_cost IS NULL OR isnan(other_cost) THEN 0.0 ELSE other_cost END) AS _parts FROM labelled),
prepared AS (
  SELECT s.work_order_id, s.unit_number, s.job_code, s.job_open_date AS event_ts, s.job_description, s.job_reason,
         s.subsystem, s.system, s.is_corrective, CASE WHEN is_corrective THEN 0.0 ELSE _labour END AS pm_labour_cost, CASE WHEN is_corrective THEN 0.0 ELSE _parts END AS pm_parts_cost, CASE WHEN is_corrective THEN _labour ELSE 0.0 END AS cm_labour_cost, CASE WHEN is_corrective THEN _parts ELSE 0.0 END AS cm_parts_cost, _labour + _parts AS total_cost, d.km_2025 AS mileage_km,
         CAST(floor(floor(date_diff('microsecond', (SELECT min(job_open_date) FROM cur), s.job_open_date) / 86400000000.0) / 30.44) AS INTEGER) AS age_months
  FROM s LEFT JOIN distance_driven d ON d.unit_number = s.unit_number
)
SELECT subsystem, CAST(row_number() OVER (ORDER BY subsystem) AS INTEGER) AS position, count(*) AS rows
FROM prepared WHERE subsystem IS NOT NULL GROUP BY subsystem
