-- Orders with two or more distinct versions: first and last version and the cost change.
WITH v AS (
  SELECT work_order_id, updated_at, (CASE WHEN labor_cost IS NULL OR isnan(labor_cost) THEN 0.0 ELSE labor_cost END) + (CASE WHEN part_cost IS NULL OR isnan(part_cost) THEN 0.0 ELSE part_cost END) + (CASE WHEN other_cost IS NULL OR isnan(other_cost) THEN 0.0 ELSE other_cost END) AS total FROM (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY work_order_id, updated_at) = 1)
)
SELECT work_order_id, count(*) AS versions, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
       arg_min(total, updated_at) AS first_total, arg_max(total, updated_at) AS last_total,
       arg_max(total, updated_at) - arg_min(total, updated_at) AS total_change
FROM v GROUP BY work_order_id HAVING count(*) >= 2
