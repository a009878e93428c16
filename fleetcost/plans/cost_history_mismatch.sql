-- Lines whose stored total is missing or off the sum of parts by more than 0.005.
WITH h AS (SELECT row_id, event_ts, subsystem, pm_labour_cost, pm_parts_cost, cm_labour_cost, cm_parts_cost,
         coalesce(pm_labour_cost, 0.0) + coalesce(pm_parts_cost, 0.0) + coalesce(cm_labour_cost, 0.0) + coalesce(cm_parts_cost, 0.0) AS total_cost,
         cs.total_cost AS stored_total, age_months, mileage_km, make, model
  FROM cost_series cs QUALIFY row_number() OVER (PARTITION BY row_id) = 1)
SELECT row_id, subsystem, event_ts, stored_total, total_cost AS recomputed_total, stored_total - total_cost AS difference
FROM h WHERE stored_total IS NULL OR abs(stored_total - total_cost) > 0.005
