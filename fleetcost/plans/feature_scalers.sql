-- Per-series train mean and scale (population deviation, 1 when constant) of each tree input.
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
), n AS (SELECT subsystem, count(*) AS n FROM f GROUP BY 1),
sp AS (
  SELECT f.*, CASE WHEN f.step >= n.n - (CASE WHEN n.n < 10 THEN greatest(1, CAST(floor(0.3 * n.n) AS BIGINT)) ELSE CAST(ceil(0.2 * n.n) AS BIGINT) END)
                   THEN 'test' ELSE 'train' END AS split
  FROM f JOIN n USING (subsystem)
)
  SELECT subsystem, 'pm_labour_cost' AS feature, CAST(0 AS INTEGER) AS feature_index, avg(CAST(pm_labour_cost AS DOUBLE)) AS mean, CASE WHEN min(pm_labour_cost) = max(pm_labour_cost) THEN 1.0 ELSE stddev_pop(CAST(pm_labour_cost AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'pm_parts_cost' AS feature, CAST(1 AS INTEGER) AS feature_index, avg(CAST(pm_parts_cost AS DOUBLE)) AS mean, CASE WHEN min(pm_parts_cost) = max(pm_parts_cost) THEN 1.0 ELSE stddev_pop(CAST(pm_parts_cost AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'cm_labour_cost' AS feature, CAST(2 AS INTEGER) AS feature_index, avg(CAST(cm_labour_cost AS DOUBLE)) AS mean, CASE WHEN min(cm_labour_cost) = max(cm_labour_cost) THEN 1.0 ELSE stddev_pop(CAST(cm_labour_cost AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'cm_parts_cost' AS feature, CAST(3 AS INTEGER) AS feature_index, avg(CAST(cm_parts_cost AS DOUBLE)) AS mean, CASE WHEN min(cm_parts_cost) = max(cm_parts_cost) THEN 1.0 ELSE stddev_pop(CAST(cm_parts_cost AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'age_months' AS feature, CAST(4 AS INTEGER) AS feature_index, avg(CAST(age_months AS DOUBLE)) AS mean, CASE WHEN min(age_months) = max(age_months) THEN 1.0 ELSE stddev_pop(CAST(age_months AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'mileage_km' AS feature, CAST(5 AS INTEGER) AS feature_index, avg(CAST(mileage_km AS DOUBLE)) AS mean, CASE WHEN min(mileage_km) = max(mileage_km) THEN 1.0 ELSE stddev_pop(CAST(mileage_km AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'mileage_change' AS feature, CAST(6 AS INTEGER) AS feature_index, avg(CAST(mileage_change AS DOUBLE)) AS mean, CASE WHEN min(mileage_change) = max(mileage_change) THEN 1.0 ELSE stddev_pop(CAST(mileage_change AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'age_group' AS feature, CAST(7 AS INTEGER) AS feature_index, avg(CAST(age_group AS DOUBLE)) AS mean, CASE WHEN min(age_group) = max(age_group) THEN 1.0 ELSE stddev_pop(CAST(age_group AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'month' AS feature, CAST(8 AS INTEGER) AS feature_index, avg(CAST(month AS DOUBLE)) AS mean, CASE WHEN min(month) = max(month) THEN 1.0 ELSE stddev_pop(CAST(month AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'quarter' AS feature, CAST(9 AS INTEGER) AS feature_index, avg(CAST(quarter AS DOUBLE)) AS mean, CASE WHEN min(quarter) = max(quarter) THEN 1.0 ELSE stddev_pop(CAST(quarter AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'year' AS feature, CAST(10 AS INTEGER) AS feature_index, avg(CAST(year AS DOUBLE)) AS mean, CASE WHEN min(year) = max(year) THEN 1.0 ELSE stddev_pop(CAST(year AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'day_of_year' AS feature, CAST(11 AS INTEGER) AS feature_index, avg(CAST(day_of_year AS DOUBLE)) AS mean, CASE WHEN min(day_of_year) = max(day_of_year) THEN 1.0 ELSE stddev_pop(CAST(day_of_year AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'days_since_start' AS feature, CAST(12 AS INTEGER) AS feature_index, avg(CAST(days_since_start AS DOUBLE)) AS mean, CASE WHEN min(days_since_start) = max(days_since_start) THEN 1.0 ELSE stddev_pop(CAST(days_since_start AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'month_sin' AS feature, CAST(13 AS INTEGER) AS feature_index, avg(CAST(month_sin AS DOUBLE)) AS mean, CASE WHEN min(month_sin) = max(month_sin) THEN 1.0 ELSE stddev_pop(CAST(month_sin AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'month_cos' AS feature, CAST(14 AS INTEGER) AS feature_index, avg(CAST(month_cos AS DOUBLE)) AS mean, CASE WHEN min(month_cos) = max(month_cos) THEN 1.0 ELSE stddev_pop(CAST(month_cos AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'total_cost_lag_1' AS feature, CAST(15 AS INTEGER) AS feature_index, avg(CAST(total_cost_lag_1 AS DOUBLE)) AS mean, CASE WHEN min(total_cost_lag_1) = max(total_cost_lag_1) THEN 1.0 ELSE stddev_pop(CAST(total_cost_lag_1 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'total_cost_lag_2' AS feature, CAST(16 AS INTEGER) AS feature_index, avg(CAST(total_cost_lag_2 AS DOUBLE)) AS mean, CASE WHEN min(total_cost_lag_2) = max(total_cost_lag_2) THEN 1.0 ELSE stddev_pop(CAST(total_cost_lag_2 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'total_cost_lag_3' AS feature, CAST(17 AS INTEGER) AS feature_index, avg(CAST(total_cost_lag_3 AS DOUBLE)) AS mean, CASE WHEN min(total_cost_lag_3) = max(total_cost_lag_3) THEN 1.0 ELSE stddev_pop(CAST(total_cost_lag_3 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'total_cost_lag_6' AS feature, CAST(18 AS INTEGER) AS feature_index, avg(CAST(total_cost_lag_6 AS DOUBLE)) AS mean, CASE WHEN min(total_cost_lag_6) = max(total_cost_lag_6) THEN 1.0 ELSE stddev_pop(CAST(total_cost_lag_6 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'pm_cost_lag_1' AS feature, CAST(19 AS INTEGER) AS feature_index, avg(CAST(pm_cost_lag_1 AS DOUBLE)) AS mean, CASE WHEN min(pm_cost_lag_1) = max(pm_cost_lag_1) THEN 1.0 ELSE stddev_pop(CAST(pm_cost_lag_1 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'pm_cost_lag_2' AS feature, CAST(20 AS INTEGER) AS feature_index, avg(CAST(pm_cost_lag_2 AS DOUBLE)) AS mean, CASE WHEN min(pm_cost_lag_2) = max(pm_cost_lag_2) THEN 1.0 ELSE stddev_pop(CAST(pm_cost_lag_2 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'pm_cost_lag_3' AS feature, CAST(21 AS INTEGER) AS feature_index, avg(CAST(pm_cost_lag_3 AS DOUBLE)) AS mean, CASE WHEN min(pm_cost_lag_3) = max(pm_cost_lag_3) THEN 1.0 ELSE stddev_pop(CAST(pm_cost_lag_3 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'pm_cost_lag_6' AS feature, CAST(22 AS INTEGER) AS feature_index, avg(CAST(pm_cost_lag_6 AS DOUBLE)) AS mean, CASE WHEN min(pm_cost_lag_6) = max(pm_cost_lag_6) THEN 1.0 ELSE stddev_pop(CAST(pm_cost_lag_6 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'cm_cost_lag_1' AS feature, CAST(23 AS INTEGER) AS feature_index, avg(CAST(cm_cost_lag_1 AS DOUBLE)) AS mean, CASE WHEN min(cm_cost_lag_1) = max(cm_cost_lag_1) THEN 1.0 ELSE stddev_pop(CAST(cm_cost_lag_1 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'cm_cost_lag_2' AS feature, CAST(24 AS INTEGER) AS feature_index, avg(CAST(cm_cost_lag_2 AS DOUBLE)) AS mean, CASE WHEN min(cm_cost_lag_2) = max(cm_cost_lag_2) THEN 1.0 ELSE stddev_pop(CAST(cm_cost_lag_2 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'cm_cost_lag_3' AS feature, CAST(25 AS INTEGER) AS feature_index, avg(CAST(cm_cost_lag_3 AS DOUBLE)) AS mean, CASE WHEN min(cm_cost_lag_3) = max(cm_cost_lag_3) THEN 1.0 ELSE stddev_pop(CAST(cm_cost_lag_3 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'cm_cost_lag_6' AS feature, CAST(26 AS INTEGER) AS feature_index, avg(CAST(cm_cost_lag_6 AS DOUBLE)) AS mean, CASE WHEN min(cm_cost_lag_6) = max(cm_cost_lag_6) THEN 1.0 ELSE stddev_pop(CAST(cm_cost_lag_6 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'total_cost_rolling_mean_3' AS feature, CAST(27 AS INTEGER) AS feature_index, avg(CAST(total_cost_rolling_mean_3 AS DOUBLE)) AS mean, CASE WHEN min(total_cost_rolling_mean_3) = max(total_cost_rolling_mean_3) THEN 1.0 ELSE stddev_pop(CAST(total_cost_rolling_mean_3 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'total_cost_rolling_std_3' AS feature, CAST(28 AS INTEGER) AS feature_index, avg(CAST(total_cost_rolling_std_3 AS DOUBLE)) AS mean, CASE WHEN min(total_cost_rolling_std_3) = max(total_cost_rolling_std_3) THEN 1.0 ELSE stddev_pop(CAST(total_cost_rolling_std_3 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'total_cost_rolling_max_3' AS feature, CAST(29 AS INTEGER) AS feature_index, avg(CAST(total_cost_rolling_max_3 AS DOUBLE)) AS mean, CASE WHEN min(total_cost_rolling_max_3) = max(total_cost_rolling_max_3) THEN 1.0 ELSE stddev_pop(CAST(total_cost_rolling_max_3 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'total_cost_rolling_mean_6' AS feature, CAST(30 AS INTEGER) AS feature_index, avg(CAST(total_cost_rolling_mean_6 AS DOUBLE)) AS mean, CASE WHEN min(total_cost_rolling_mean_6) = max(total_cost_rolling_mean_6) THEN 1.0 ELSE stddev_pop(CAST(total_cost_rolling_mean_6 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'total_cost_rolling_std_6' AS feature, CAST(31 AS INTEGER) AS feature_index, avg(CAST(total_cost_rolling_std_6 AS DOUBLE)) AS mean, CASE WHEN min(total_cost_rolling_std_6) = max(total_cost_rolling_std_6) THEN 1.0 ELSE stddev_pop(CAST(total_cost_rolling_std_6 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'total_cost_rolling_max_6' AS feature, CAST(32 AS INTEGER) AS feature_index, avg(CAST(total_cost_rolling_max_6 AS DOUBLE)) AS mean, CASE WHEN min(total_cost_rolling_max_6) = max(total_cost_rolling_max_6) THEN 1.0 ELSE stddev_pop(CAST(total_cost_rolling_max_6 AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
  UNION ALL
  SELECT subsystem, 'had_cost_last_month' AS feature, CAST(33 AS INTEGER) AS feature_index, avg(CAST(had_cost_last_month AS DOUBLE)) AS mean, CASE WHEN min(had_cost_last_month) = max(had_cost_last_month) THEN 1.0 ELSE stddev_pop(CAST(had_cost_last_month AS DOUBLE)) END AS scale FROM sp WHERE split = 'train' GROUP BY subsystem
