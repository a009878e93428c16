-- Preventive/corrective split of every distinct work-order version.
WITH v AS (
  SELECT * FROM work_orders
  QUALIFY row_number() OVER (PARTITION BY work_order_id, updated_at) = 1
), c AS (
  SELECT work_order_id, updated_at,
         coalesce(contains(lower(job_reason), 'warranty'), false) AS is_corrective,
         CASE WHEN labor_cost IS NULL OR isnan(labor_cost) THEN 0.0 ELSE labor_cost END AS labour,
         (CASE WHEN part_cost IS NULL OR isnan(part_cost) THEN 0.0 ELSE part_cost END)
           + (CASE WHEN other_cost IS NULL OR isnan(other_cost) THEN 0.0 ELSE other_cost END) AS parts
  FROM v
)
SELECT work_order_id, updated_at, is_corrective,
       CASE WHEN is_corrective THEN 0.0 ELSE labour END AS pm_labour_cost,
       CASE WHEN is_corrective THEN 0.0 ELSE parts END AS pm_parts_cost,
       CASE WHEN is_corrective THEN labour ELSE 0.0 END AS cm_labour_cost,
       CASE WHEN is_corrective THEN parts ELSE 0.0 END AS cm_parts_cost,
       labour + parts AS total_cost
FROM c
