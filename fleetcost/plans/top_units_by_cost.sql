-- The ten costliest buses of each calendar year over current orders.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY updated_at DESC) = 1), s0 AS (SELECT *, coalesce(contains(lower(job_reason), 'warranty'), false) AS is_corrective, (CASE WHEN labor_cost IS NULL OR isnan(labor_cost) THEN 0.0 ELSE labor_cost END) AS _labour, (CASE WHEN part_cost IS NULL OR isnan(part_cost) THEN 0.0 ELSE part_cost END) + (CASE WHEN other_cost IS NULL OR isnan(other_cost) THEN 0.0 ELSE other_cost END) AS _parts FROM cur WHERE job_open_date IS NOT NULL AND unit_number IS NOT NULL),
s AS (SELECT *, CASE WHEN is_corrective THEN 0.0 ELSE _labour END AS pm_labour_cost, CASE WHEN is_corrective THEN 0.0 ELSE _parts END AS pm_parts_cost, CASE WHEN is_corrective THEN _labour ELSE 0.0 END AS cm_labour_cost, CASE WHEN is_corrective THEN _parts ELSE 0.0 END AS cm_parts_cost, _labour + _parts AS total_cost FROM s0),
u AS (
  SELECT CAST(year(job_open_date) AS INTEGER) AS year, unit_number, count(*) AS orders, sum(total_cost) AS total_cost,
         sum(cm_labour_cost + cm_parts_cost) AS cm_cost
  FROM s GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_cost DESC, unit_number ASC) AS INTEGER) AS rank FROM u
)
SELECT year, rank, unit_number, orders, total_cost, cm_cost FROM ranked WHERE rank <= 10
