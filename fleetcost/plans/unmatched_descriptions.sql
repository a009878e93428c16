-- The 100 most frequent normalised descriptions that no keyword rule matches.
WITH cur AS (
  SELECT work_order_id, job_description, lower(regexp_replace(job_description, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS text,
         (CASE WHEN labor_cost IS NULL OR isnan(labor_cost) THEN 0.0 ELSE labor_cost END)
         + (CASE WHEN part_cost IS NULL OR isnan(part_cost) THEN 0.0 ELSE part_cost END)
         + (CASE WHEN other_cost IS NULL OR isnan(other_cost) THEN 0.0 ELSE other_cost END) AS total
  FROM work_orders
  QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY updated_at DESC) = 1
), r AS (
  SELECT lower(regexp_replace(keyword, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS needle FROM keyword_rules
), unmatched AS (
  SELECT * FROM cur
  WHERE job_description IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM r WHERE r.needle IS NOT NULL AND r.needle <> '' AND contains(cur.text, r.needle))
), g AS (SELECT text AS description, count(*) AS orders, sum(total) AS total_cost FROM unmatched GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY orders DESC, description ASC) AS INTEGER) AS rank, description, orders, total_cost FROM g
) WHERE rank <= 100
