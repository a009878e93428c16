-- Records, total and mean cost and corrective share per bus age band.
WITH h AS (SELECT row_id, event_ts, subsystem, pm_labour_cost, pm_parts_cost, cm_labour_cost, cm_parts_cost,
         coalesce(pm_labour_cost, 0.0) + coalesce(pm_parts_cost, 0.0) + coalesce(cm_labour_cost, 0.0) + coalesce(cm_parts_cost, 0.0) AS total_cost,
         cs.total_cost AS stored_total, age_months, mileage_km, make, model
  FROM cost_series cs QUALIFY row_number() OVER (PARTITION BY row_id) = 1)
SELECT CAST(CASE WHEN age_months > 0 AND age_months <= 24 THEN 0 WHEN age_months > 24 AND age_months <= 48 THEN 1 WHEN age_months > 48 AND age_months <= 72 THEN 2 WHEN age_months > 72 AND age_months <= 96 THEN 3 WHEN age_months > 96 AND age_months <= 200 THEN 4 ELSE -1 END AS INTEGER) AS age_group, count(*) AS records, sum(total_cost) AS total_cost, avg(total_cost) AS avg_total_cost,
       CASE WHEN sum(total_cost) = 0 THEN NULL ELSE sum(coalesce(cm_labour_cost, 0.0) + coalesce(cm_parts_cost, 0.0)) / sum(total_cost) END AS cm_share
FROM h GROUP BY 1
