-- Job codes listed two or more times in the lookup.
WITH codes AS (
  SELECT job_code, count(*) AS rows, list_sort(list(DISTINCT subsystem) FILTER (WHERE subsystem IS NOT NULL)) AS subsystems
  FROM subsystem_lookup WHERE job_code IS NOT NULL GROUP BY job_code HAVING count(*) >= 2
)
SELECT c.job_code, c.rows, coalesce(c.subsystems, []) AS subsystems, len(coalesce(c.subsystems, [])) >= 2 AS conflicting,
       (SELECT count(DISTINCT w.work_order_id) FROM work_orders w WHERE w.job_code = c.job_code) AS orders_affected
FROM codes c
