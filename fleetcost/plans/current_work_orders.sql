-- Newest export of every work order, with its number of distinct versions.
SELECT w.work_order_id, w.unit_number, w.job_code, w.truncated_job_code, w.job_open_date,
       w.job_description, w.job_reason, w.labor_cost, w.part_cost, w.other_cost, w.updated_at,
       v.versions
FROM (
  SELECT * FROM work_orders
  QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY updated_at DESC) = 1
) w
JOIN (SELECT work_order_id, count(DISTINCT updated_at) AS versions FROM work_orders GROUP BY work_order_id) v
  USING (work_order_id)
