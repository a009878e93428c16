-- Job-code lookup: every matching lookup row gives a row; null codes match null codes.
WITH v AS (
  SELECT work_order_id, updated_at, job_code FROM work_orders
  QUALIFY row_number() OVER (PARTITION BY work_order_id, updated_at) = 1
)
SELECT v.work_order_id, v.updated_at, v.job_code, l.subsystem, l.system
FROM v LEFT JOIN subsystem_lookup l ON v.job_code IS NOT DISTINCT FROM l.job_code
