-- Records, date range, mean total and reliability grade per subsystem.
WITH h AS (SELECT row_id, event_ts, subsystem, pm_labour_cost, pm_parts_cost, cm_labour_cost, cm_parts_cost,
         coalesce(pm_labour_cost, 0.0) + coalesce(pm_parts_cost, 0.0) + coalesce(cm_labour_cost, 0.0) + coalesce(cm_parts_cost, 0.0) AS total_cost,
         cs.total_cost AS stored_total, age_months, mileage_km, make, model
  FROM cost_series cs QUALIFY row_number() OVER (PARTITION BY row_id) = 1)
SELECT subsystem, count(*) AS records, min(event_ts) AS first_ts, max(event_ts) AS last_ts, avg(total_cost) AS avg_total_cost,
       CASE WHEN count(*) >= 30 THEN 'reliable' WHEN count(*) >= 10 THEN 'limited' ELSE 'unreliable' END AS reliability
FROM h WHERE subsystem IS NOT NULL AND event_ts IS NOT NULL GROUP BY subsystem
