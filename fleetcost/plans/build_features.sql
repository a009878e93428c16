-- The 34 tree inputs and the label of every series row.
WITH h AS (SELECT row_id, event_ts, subsystem, pm_labour_cost, pm_parts_cost, cm_labour_cost, cm_parts_cost,
         coalesce(pm_labour_cost, 0.0) + coalesce(pm_parts_cost, 0.0) + coalesce(cm_labour_cost, 0.0) + coalesce(cm_parts_cost, 0.0) AS total_cost,
         cs.total_cost AS stored_total, age_months, mileage_km, make, model
  FROM cost_series cs QUALIFY row_number() OVER (PARTITION BY row_id) = 1), b AS (
  SELECT row_id, subsystem, event_ts,
         coalesce(pm_labour_cost, 0.0) AS pm_labour_cost, coalesce(pm_parts_cost, 0.0) AS pm_parts_cost,
         coalesce(cm_labour_cost, 0.0) AS cm_labour_cost, coalesce(cm_parts_cost, 0.0) AS cm_parts_cost,
         coalesce(CAST(age_months AS DOUBLE), 0.0) AS age_months, mileage_km AS raw_mileage, coalesce(mileage_km, 0.0) AS mileage_km
  FROM h WHERE subsystem IS NOT NULL AND event_ts IS NOT NULL
), b2 AS (
  SELECT *, pm_labour_cost + pm_parts_cost AS pm, cm_labour_cost + cm_parts_cost AS cm,
         pm_labour_cost + pm_parts_cost + cm_labour_cost + cm_parts_cost AS total_cost FROM b
), f AS (
  SELECT row_id, subsystem,
    CAST(row_number() OVER w - 1 AS INTEGER) AS step, event_ts,
    pm_labour_cost, pm_parts_cost, cm_labour_cost, cm_parts_cost, age_months, mileage_km,
    coalesce(raw_mileage - lag(raw_mileage, 1) OVER w, 0.0) AS mileage_change,
    CAST(CASE WHEN age_months > 0 AND age_months <= 24 THEN 0 WHEN age_months > 24 AND age_months <= 48 THEN 1 WHEN age_months > 48 AND age_months <= 72 THEN 2 WHEN age_months > 72 AND age_months <= 96 THEN 3 WHEN age_months > 96 AND age_months <= 200 THEN 4 ELSE -1 END AS INTEGER) AS age_group,
    CAST(month(event_ts) AS INTEGER) AS month, CAST(quarter(event_ts) AS INTEGER) AS quarter,
    CAST(year(event_ts) AS INTEGER) AS year, CAST(dayofyear(event_ts) AS INTEGER) AS day_of_year,
    CAST(floor(date_diff('microsecond', first_value(event_ts) OVER w, event_ts) / 86400000000.0) AS INTEGER) AS days_since_start,
    sin(2 * pi() * month(event_ts) / 12.0) AS month_sin, cos(2 * pi() * month(event_ts) / 12.0) AS month_cos,
    coalesce(lag(total_cost, 1) OVER w, 0.0) AS total_cost_lag_1, coalesce(lag(total_cost, 2) OVER w, 0.0) AS total_cost_lag_2,
    coalesce(lag(total_cost, 3) OVER w, 0.0) AS total_cost_lag_3, coalesce(lag(total_cost, 6) OVER w, 0.0) AS total_cost_lag_6,
    coalesce(lag(pm, 1) OVER w, 0.0) AS pm_cost_lag_1, coalesce(lag(pm, 2) OVER w, 0.0) AS pm_cost_lag_2,
    coalesce(lag(pm, 3) OVER w, 0.0) AS pm_cost_lag_3, coalesce(lag(pm, 6) OVER w, 0.0) AS pm_cost_lag_6,
    coalesce(lag(cm, 1) OVER w, 0.0) AS cm_cost_lag_1, coalesce(lag(cm, 2) OVER w, 0.0) AS cm_cost_lag_2,
    coalesce(lag(cm, 3) OVER w, 0.0) AS cm_cost_lag_3, coalesce(lag(cm, 6) OVER w, 0.0) AS cm_cost_lag_6,
    avg(total_cost) OVER w3 AS total_cost_rolling_mean_3, coalesce(stddev_samp(total_cost) OVER w3, 0.0) AS total_cost_rolling_std_3,
    max(total_cost) OVER w3 AS total_cost_rolling_max_3,
    avg(total_cost) OVER w6 AS total_cost_rolling_mean_6, coalesce(stddev_samp(total_cost) OVER w6, 0.0) AS total_cost_rolling_std_6,
    max(total_cost) OVER w6 AS total_cost_rolling_max_6,
    CAST(CASE WHEN lag(total_cost, 1) OVER w > 0 THEN 1 ELSE 0 END AS INTEGER) AS had_cost_last_month,
    total_cost
  FROM b2
  WINDOW w AS (PARTITION BY subsystem ORDER BY event_ts, row_id),
         w3 AS (PARTITION BY subsystem ORDER BY event_ts, row_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w6 AS (PARTITION BY subsystem ORDER BY event_ts, row_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)
SELECT * FROM f
