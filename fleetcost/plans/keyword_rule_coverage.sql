-- Current orders each rule matches and labels; shadowed rules match but never label.
WITH cur AS (
  SELECT work_order_id, lower(regexp_replace(job_description, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS text FROM work_orders
  QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY updated_at DESC) = 1
), r AS (
  SELECT rule_order, lower(regexp_replace(keyword, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS needle FROM keyword_rules
), pairs AS (
  SELECT cur.work_order_id, r.rule_order
  FROM cur JOIN r ON r.needle IS NOT NULL AND r.needle <> '' AND contains(cur.text, r.needle)
), firsts AS (SELECT work_order_id, min(rule_order) AS rule_order FROM pairs GROUP BY 1),
m AS (SELECT rule_order, count(*) AS matches FROM pairs GROUP BY 1),
w AS (SELECT rule_order, count(*) AS wins FROM firsts GROUP BY 1)
SELECT k.rule_order, k.keyword, k.subsystem,
       coalesce(m.matches, 0) AS matches, coalesce(w.wins, 0) AS wins,
       coalesce(m.matches, 0) > 0 AND coalesce(w.wins, 0) = 0 AS shadowed
FROM keyword_rules k LEFT JOIN m USING (rule_order) LEFT JOIN w USING (rule_order)
