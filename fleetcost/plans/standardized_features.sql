-- Tree inputs standardised with each series' train statistics.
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
),
st AS (
  SELECT subsystem,
    avg(CAST(pm_labour_cost AS DOUBLE)) AS m0, CASE WHEN min(pm_labour_cost) = max(pm_labour_cost) THEN 1.0 ELSE stddev_pop(CAST(pm_labour_cost AS DOUBLE)) END AS s0,
    avg(CAST(pm_parts_cost AS DOUBLE)) AS m1, CASE WHEN min(pm_parts_cost) = max(pm_parts_cost) THEN 1.0 ELSE stddev_pop(CAST(pm_parts_cost AS DOUBLE)) END AS s1,
    avg(CAST(cm_labour_cost AS DOUBLE)) AS m2, CASE WHEN min(cm_labour_cost) = max(cm_labour_cost) THEN 1.0 ELSE stddev_pop(CAST(cm_labour_cost AS DOUBLE)) END AS s2,
    avg(CAST(cm_parts_cost AS DOUBLE)) AS m3, CASE WHEN min(cm_parts_cost) = max(cm_parts_cost) THEN 1.0 ELSE stddev_pop(CAST(cm_parts_cost AS DOUBLE)) END AS s3,
    avg(CAST(age_months AS DOUBLE)) AS m4, CASE WHEN min(age_months) = max(age_months) THEN 1.0 ELSE stddev_pop(CAST(age_months AS DOUBLE)) END AS s4,
    avg(CAST(mileage_km AS DOUBLE)) AS m5, CASE WHEN min(mileage_km) = max(mileage_km) THEN 1.0 ELSE stddev_pop(CAST(mileage_km AS DOUBLE)) END AS s5,
    avg(CAST(mileage_change AS DOUBLE)) AS m6, CASE WHEN min(mileage_change) = max(mileage_change) THEN 1.0 ELSE stddev_pop(CAST(mileage_change AS DOUBLE)) END AS s6,
    avg(CAST(age_group AS DOUBLE)) AS m7, CASE WHEN min(age_group) = max(age_group) THEN 1.0 ELSE stddev_pop(CAST(age_group AS DOUBLE)) END AS s7,
    avg(CAST(month AS DOUBLE)) AS m8, CASE WHEN min(month) = max(month) THEN 1.0 ELSE stddev_pop(CAST(month AS DOUBLE)) END AS s8,
    avg(CAST(quarter AS DOUBLE)) AS m9, CASE WHEN min(quarter) = max(quarter) THEN 1.0 ELSE stddev_pop(CAST(quarter AS DOUBLE)) END AS s9,
    avg(CAST(year AS DOUBLE)) AS m10, CASE WHEN min(year) = max(year) THEN 1.0 ELSE stddev_pop(CAST(year AS DOUBLE)) END AS s10,
    avg(CAST(day_of_year AS DOUBLE)) AS m11, CASE WHEN min(day_of_year) = max(day_of_year) THEN 1.0 ELSE stddev_pop(CAST(day_of_year AS DOUBLE)) END AS s11,
    avg(CAST(days_since_start AS DOUBLE)) AS m12, CASE WHEN min(days_since_start) = max(days_since_start) THEN 1.0 ELSE stddev_pop(CAST(days_since_start AS DOUBLE)) END AS s12,
    avg(CAST(month_sin AS DOUBLE)) AS m13, CASE WHEN min(month_sin) = max(month_sin) THEN 1.0 ELSE stddev_pop(CAST(month_sin AS DOUBLE)) END AS s13,
    avg(CAST(month_cos AS DOUBLE)) AS m14, CASE WHEN min(month_cos) = max(month_cos) THEN 1.0 ELSE stddev_pop(CAST(month_cos AS DOUBLE)) END AS s14,
    avg(CAST(total_cost_lag_1 AS DOUBLE)) AS m15, CASE WHEN min(total_cost_lag_1) = max(total_cost_lag_1) THEN 1.0 ELSE stddev_pop(CAST(total_cost_lag_1 AS DOUBLE)) END AS s15,
    avg(CAST(total_cost_lag_2 AS DOUBLE)) AS m16, CASE WHEN min(total_cost_lag_2) = max(total_cost_lag_2) THEN 1.0 ELSE stddev_pop(CAST(total_cost_lag_2 AS DOUBLE)) END AS s16,
    avg(CAST(total_cost_lag_3 AS DOUBLE)) AS m17, CASE WHEN min(total_cost_lag_3) = max(total_cost_lag_3) THEN 1.0 ELSE stddev_pop(CAST(total_cost_lag_3 AS DOUBLE)) END AS s17,
    avg(CAST(total_cost_lag_6 AS DOUBLE)) AS m18, CASE WHEN min(total_cost_lag_6) = max(total_cost_lag_6) THEN 1.0 ELSE stddev_pop(CAST(total_cost_lag_6 AS DOUBLE)) END AS s18,
    avg(CAST(pm_cost_lag_1 AS DOUBLE)) AS m19, CASE WHEN min(pm_cost_lag_1) = max(pm_cost_lag_1) THEN 1.0 ELSE stddev_pop(CAST(pm_cost_lag_1 AS DOUBLE)) END AS s19,
    avg(CAST(pm_cost_lag_2 AS DOUBLE)) AS m20, CASE WHEN min(pm_cost_lag_2) = max(pm_cost_lag_2) THEN 1.0 ELSE stddev_pop(CAST(pm_cost_lag_2 AS DOUBLE)) END AS s20,
    avg(CAST(pm_cost_lag_3 AS DOUBLE)) AS m21, CASE WHEN min(pm_cost_lag_3) = max(pm_cost_lag_3) THEN 1.0 ELSE stddev_pop(CAST(pm_cost_lag_3 AS DOUBLE)) END AS s21,
    avg(CAST(pm_cost_lag_6 AS DOUBLE)) AS m22, CASE WHEN min(pm_cost_lag_6) = max(pm_cost_lag_6) THEN 1.0 ELSE stddev_pop(CAST(pm_cost_lag_6 AS DOUBLE)) END AS s22,
    avg(CAST(cm_cost_lag_1 AS DOUBLE)) AS m23, CASE WHEN min(cm_cost_lag_1) = max(cm_cost_lag_1) THEN 1.0 ELSE stddev_pop(CAST(cm_cost_lag_1 AS DOUBLE)) END AS s23,
    avg(CAST(cm_cost_lag_2 AS DOUBLE)) AS m24, CASE WHEN min(cm_cost_lag_2) = max(cm_cost_lag_2) THEN 1.0 ELSE stddev_pop(CAST(cm_cost_lag_2 AS DOUBLE)) END AS s24,
    avg(CAST(cm_cost_lag_3 AS DOUBLE)) AS m25, CASE WHEN min(cm_cost_lag_3) = max(cm_cost_lag_3) THEN 1.0 ELSE stddev_pop(CAST(cm_cost_lag_3 AS DOUBLE)) END AS s25,
    avg(CAST(cm_cost_lag_6 AS DOUBLE)) AS m26, CASE WHEN min(cm_cost_lag_6) = max(cm_cost_lag_6) THEN 1.0 ELSE stddev_pop(CAST(cm_cost_lag_6 AS DOUBLE)) END AS s26,
    avg(CAST(total_cost_rolling_mean_3 AS DOUBLE)) AS m27, CASE WHEN min(total_cost_rolling_mean_3) = max(total_cost_rolling_mean_3) THEN 1.0 ELSE stddev_pop(CAST(total_cost_rolling_mean_3 AS DOUBLE)) END AS s27,
    avg(CAST(total_cost_rolling_std_3 AS DOUBLE)) AS m28, CASE WHEN min(total_cost_rolling_std_3) = max(total_cost_rolling_std_3) THEN 1.0 ELSE stddev_pop(CAST(total_cost_rolling_std_3 AS DOUBLE)) END AS s28,
    avg(CAST(total_cost_rolling_max_3 AS DOUBLE)) AS m29, CASE WHEN min(total_cost_rolling_max_3) = max(total_cost_rolling_max_3) THEN 1.0 ELSE stddev_pop(CAST(total_cost_rolling_max_3 AS DOUBLE)) END AS s29,
    avg(CAST(total_cost_rolling_mean_6 AS DOUBLE)) AS m30, CASE WHEN min(total_cost_rolling_mean_6) = max(total_cost_rolling_mean_6) THEN 1.0 ELSE stddev_pop(CAST(total_cost_rolling_mean_6 AS DOUBLE)) END AS s30,
    avg(CAST(total_cost_rolling_std_6 AS DOUBLE)) AS m31, CASE WHEN min(total_cost_rolling_std_6) = max(total_cost_rolling_std_6) THEN 1.0 ELSE stddev_pop(CAST(total_cost_rolling_std_6 AS DOUBLE)) END AS s31,
    avg(CAST(total_cost_rolling_max_6 AS DOUBLE)) AS m32, CASE WHEN min(total_cost_rolling_max_6) = max(total_cost_rolling_max_6) THEN 1.0 ELSE stddev_pop(CAST(total_cost_rolling_max_6 AS DOUBLE)) END AS s32,
    avg(CAST(had_cost_last_month AS DOUBLE)) AS m33, CASE WHEN min(had_cost_last_month) = max(had_cost_last_month) THEN 1.0 ELSE stddev_pop(CAST(had_cost_last_month AS DOUBLE)) END AS s33
  FROM sp WHERE split = 'train' GROUP BY subsystem
)
SELECT sp.row_id, sp.subsystem, sp.split, [(CAST(sp.pm_labour_cost AS DOUBLE) - st.m0) / st.s0, (CAST(sp.pm_parts_cost AS DOUBLE) - st.m1) / st.s1, (CAST(sp.cm_labour_cost AS DOUBLE) - st.m2) / st.s2, (CAST(sp.cm_parts_cost AS DOUBLE) - st.m3) / st.s3, (CAST(sp.age_months AS DOUBLE) - st.m4) / st.s4, (CAST(sp.mileage_km AS DOUBLE) - st.m5) / st.s5, (CAST(sp.mileage_change AS DOUBLE) - st.m6) / st.s6, (CAST(sp.age_group AS DOUBLE) - st.m7) / st.s7, (CAST(sp.month AS DOUBLE) - st.m8) / st.s8, (CAST(sp.quarter AS DOUBLE) - st.m9) / st.s9, (CAST(sp.year AS DOUBLE) - st.m10) / st.s10, (CAST(sp.day_of_year AS DOUBLE) - st.m11) / st.s11, (CAST(sp.days_since_start AS DOUBLE) - st.m12) / st.s12, (CAST(sp.month_sin AS DOUBLE) - st.m13) / st.s13, (CAST(sp.month_cos AS DOUBLE) - st.m14) / st.s14, (CAST(sp.total_cost_lag_1 AS DOUBLE) - st.m15) / st.s15, (CAST(sp.total_cost_lag_2 AS DOUBLE) - st.m16) / st.s16, (CAST(sp.total_cost_lag_3 AS DOUBLE) - st.m17) / st.s17, (CAST(sp.total_cost_lag_6 AS DOUBLE) - st.m18) / st.s18, (CAST(sp.pm_cost_lag_1 AS DOUBLE) - st.m19) / st.s19, (CAST(sp.pm_cost_lag_2 AS DOUBLE) - st.m20) / st.s20, (CAST(sp.pm_cost_lag_3 AS DOUBLE) - st.m21) / st.s21, (CAST(sp.pm_cost_lag_6 AS DOUBLE) - st.m22) / st.s22, (CAST(sp.cm_cost_lag_1 AS DOUBLE) - st.m23) / st.s23, (CAST(sp.cm_cost_lag_2 AS DOUBLE) - st.m24) / st.s24, (CAST(sp.cm_cost_lag_3 AS DOUBLE) - st.m25) / st.s25, (CAST(sp.cm_cost_lag_6 AS DOUBLE) - st.m26) / st.s26, (CAST(sp.total_cost_rolling_mean_3 AS DOUBLE) - st.m27) / st.s27, (CAST(sp.total_cost_rolling_std_3 AS DOUBLE) - st.m28) / st.s28, (CAST(sp.total_cost_rolling_max_3 AS DOUBLE) - st.m29) / st.s29, (CAST(sp.total_cost_rolling_mean_6 AS DOUBLE) - st.m30) / st.s30, (CAST(sp.total_cost_rolling_std_6 AS DOUBLE) - st.m31) / st.s31, (CAST(sp.total_cost_rolling_max_6 AS DOUBLE) - st.m32) / st.s32, (CAST(sp.had_cost_last_month AS DOUBLE) - st.m33) / st.s33] AS features, sp.total_cost AS label
FROM sp JOIN st USING (subsystem)
