-- Each request with its history summary and final error.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY updated_at DESC) = 1), c AS (SELECT *, lower(regexp_replace(job_description, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS text FROM cur), r AS (SELECT rule_order, lower(regexp_replace(keyword, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS needle FROM keyword_rules),
hit AS (
  SELECT c.work_order_id, min(r.rule_order) AS rule_order
  FROM c JOIN r ON r.needle IS NOT NULL AND r.needle <> '' AND contains(c.text, r.needle) GROUP BY 1
), kw AS (
  SELECT c.*, k.subsystem, k.system FROM c LEFT JOIN hit USING (work_order_id) LEFT JOIN keyword_rules k ON k.rule_order = hit.rule_order
), use_kw AS (SELECT count(subsystem) > 0 AS yes FROM kw),
labelled AS (
  SELECT * FROM kw WHERE (SELECT yes FROM use_kw)
  UNION ALL
  SELECT c.*, l.subsystem, l.system FROM c LEFT JOIN subsystem_lookup l ON c.job_code IS NOT DISTINCT FROM l.job_code
  WHERE NOT (SELECT yes FROM use_kw)
), s AS (SELECT *, coalesce(contains(lower(job_reason), 'warranty'), false) AS is_corrective, (CASE WHEN labor_cost IS NULL OR isnan(labor_cost) THEN 0.0 ELSE labor_cost END) AS _labour, (CASE WHEN part_cost IS NULL OR isnan(part_cost) THEN 0.0 ELSE part_cost END) + (CASE WHEN other_cost IS NULL OR isnan(other_cost) THEN 0.0 ELSE other_cost END) AS _parts FROM labelled),
prepared AS (
  SELECT s.work_order_id, s.unit_number, s.job_code, s.job_open_date AS event_ts, s.job_description, s.job_reason,
         s.subsystem, s.system, s.is_corrective, CASE WHEN is_corrective THEN 0.0 ELSE _labour END AS pm_labour_cost, CASE WHEN is_corrective THEN 0.0 ELSE _parts END AS pm_parts_cost, CASE WHEN is_corrective THEN _labour ELSE 0.0 END AS cm_labour_cost, CASE WHEN is_corrective THEN _parts ELSE 0.0 END AS cm_parts_cost, _labour + _parts AS total_cost, d.km_2025 AS mileage_km,
         CAST(floor(floor(date_diff('microsecond', (SELECT min(job_open_date) FROM cur), s.job_open_date) / 86400000000.0) / 30.44) AS INTEGER) AS age_months
  FROM s LEFT JOIN distance_driven d ON d.unit_number = s.unit_number
), meta_files AS (
  SELECT path, substr(path, 1, length(path) - 14) AS folder, content AS j
  FROM model_files WHERE suffix(path, '/metadata.json')
), meta_ok AS (
  SELECT * FROM meta_files WHERE j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT'
), meta AS (
  SELECT path, folder,
    coalesce(json_extract_string(j, '$.subsystem'), regexp_replace(regexp_replace(folder, '^models/', ''), '_cost_model$', '')) AS subsystem,
    coalesce(json_extract_string(j, '$.model_type'), 'LSTM') AS model_type,
    CAST(coalesce(CASE WHEN isnan(TRY_CAST(json_extract(j, '$.original_records') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract(j, '$.original_records') AS DOUBLE) END, 0) AS BIGINT) AS original_records,
    CAST(CASE WHEN isnan(TRY_CAST(json_extract(j, '$.sequence_length') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract(j, '$.sequence_length') AS DOUBLE) END AS INTEGER) AS sequence_length,
    CASE WHEN isnan(TRY_CAST(json_extract(j, '$.train_mae') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract(j, '$.train_mae') AS DOUBLE) END AS train_mae,
    CASE WHEN isnan(TRY_CAST(json_extract(j, '$.test_mae') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract(j, '$.test_mae') AS DOUBLE) END AS test_mae,
    CASE WHEN isnan(TRY_CAST(json_extract(j, '$.test_r2') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract(j, '$.test_r2') AS DOUBLE) END AS test_r2,
    CAST(CASE WHEN isnan(TRY_CAST(json_extract(j, '$.train_samples') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract(j, '$.train_samples') AS DOUBLE) END AS BIGINT) AS train_samples,
    CAST(CASE WHEN isnan(TRY_CAST(json_extract(j, '$.test_samples') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract(j, '$.test_samples') AS DOUBLE) END AS BIGINT) AS test_samples,
    CASE WHEN isnan(TRY_CAST(json_extract(j, '$.avg_cost') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract(j, '$.avg_cost') AS DOUBLE) END AS avg_cost,
    CASE WHEN isnan(TRY_CAST(json_extract(j, '$.mae_pct_of_avg') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract(j, '$.mae_pct_of_avg') AS DOUBLE) END AS mae_pct_of_avg,
    CAST(CASE WHEN isnan(TRY_CAST(json_extract(j, '$.total_epochs') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract(j, '$.total_epochs') AS DOUBLE) END AS INTEGER) AS total_epochs,
    CASE WHEN isnan(TRY_CAST(json_extract(j, '$.ml_comparison.rf_mae') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract(j, '$.ml_comparison.rf_mae') AS DOUBLE) END AS rf_mae,
    CASE WHEN isnan(TRY_CAST(json_extract(j, '$.ml_comparison.rf_r2') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract(j, '$.ml_comparison.rf_r2') AS DOUBLE) END AS rf_r2,
    CAST(CASE WHEN isnan(TRY_CAST(json_extract(j, '$.ml_comparison.ml_train_samples') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract(j, '$.ml_comparison.ml_train_samples') AS DOUBLE) END AS BIGINT) AS ml_train_samples,
    CAST(CASE WHEN isnan(TRY_CAST(json_extract(j, '$.ml_comparison.ml_test_samples') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract(j, '$.ml_comparison.ml_test_samples') AS DOUBLE) END AS BIGINT) AS ml_test_samples,
    CASE WHEN isnan(TRY_CAST(json_extract(j, '$.ml_comparison.xgb_mae') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract(j, '$.ml_comparison.xgb_mae') AS DOUBLE) END AS xgb_mae,
    CASE WHEN isnan(TRY_CAST(json_extract(j, '$.ml_comparison.xgb_r2') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract(j, '$.ml_comparison.xgb_r2') AS DOUBLE) END AS xgb_r2,
    EXISTS (SELECT 1 FROM model_files w WHERE w.path = folder || '/model.h5') AS has_weights
  FROM meta_ok
), catalog AS (
  SELECT regexp_replace(replace(replace(replace(subsystem, ' ', '_'), '/', '_'), '&', 'and'), '[^\p{L}\p{N}_]', '', 'g') AS id, subsystem AS name, CASE WHEN original_records >= 30 THEN 'reliable' WHEN original_records >= 10 THEN 'limited' ELSE 'unreliable' END AS reliability, original_records AS sample_count
  FROM meta WHERE model_type = 'LSTM' AND has_weights
), ids AS (SELECT id, max(name) AS name FROM catalog GROUP BY id),
resolved AS (
  SELECT q.request_id, q.subsystem AS requested, coalesce(i.name, q.subsystem) AS subsystem_name, i.name IS NOT NULL AS resolved
  FROM forecast_requests q LEFT JOIN ids i ON i.id = q.subsystem
), valid AS (
  SELECT request_id,
    CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start_day,
    CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_day,
    subsystem IS NULL OR start_date IS NULL OR end_date IS NULL OR age_months IS NULL OR mileage_km IS NULL OR bus_make IS NULL OR bus_model IS NULL AS missing
  FROM forecast_requests
), checked AS (
  SELECT request_id,
    CASE WHEN start_day IS NOT NULL AND end_day IS NOT NULL THEN CAST(12 * (year(end_day) - year(start_day)) + month(end_day) - month(start_day) AS INTEGER) END AS span_months,
    start_day, end_day, missing FROM valid
), outcome AS (
  SELECT request_id,
    CASE WHEN missing THEN 'missing_field' WHEN start_day IS NULL OR end_day IS NULL THEN 'bad_date'
         WHEN span_months < 1 THEN 'span_too_short' WHEN span_months > 24 THEN 'span_too_long' END AS error,
    span_months, start_day, end_day FROM checked
), hist AS (SELECT row_id, event_ts, subsystem, pm_labour_cost, pm_parts_cost, cm_labour_cost, cm_parts_cost,
         coalesce(pm_labour_cost, 0.0) + coalesce(pm_parts_cost, 0.0) + coalesce(cm_labour_cost, 0.0) + coalesce(cm_parts_cost, 0.0) AS total_cost,
         cs.total_cost AS stored_total, age_months, mileage_km, make, model
  FROM cost_series cs QUALIFY row_number() OVER (PARTITION BY row_id) = 1),
prim AS (
  SELECT subsystem, 'work_orders' AS source, event_ts, work_order_id AS seq, mileage_km AS raw_mileage,
    pm_labour_cost, pm_parts_cost, cm_labour_cost, cm_parts_cost, CAST(age_months AS DOUBLE) AS age_months, mileage_km
  FROM prepared WHERE subsystem IS NOT NULL AND event_ts IS NOT NULL
), fb AS (
  SELECT subsystem, 'cost_series' AS source, event_ts, row_id AS seq, mileage_km AS raw_mileage,
    pm_labour_cost, pm_parts_cost, cm_labour_cost, cm_parts_cost, CAST(age_months AS DOUBLE) AS age_months, mileage_km
  FROM hist WHERE subsystem IS NOT NULL AND event_ts IS NOT NULL AND subsystem NOT IN (SELECT subsystem FROM prim)
), allrows AS (SELECT * FROM prim UNION ALL SELECT * FROM fb),
fh AS (
  SELECT subsystem, source,
    CAST(row_number() OVER (PARTITION BY subsystem ORDER BY event_ts, seq, raw_mileage NULLS FIRST) - 1 AS INTEGER) AS position,
    event_ts, coalesce(pm_labour_cost, 0.0) AS pm_labour_cost, coalesce(pm_parts_cost, 0.0) AS pm_parts_cost,
    coalesce(cm_labour_cost, 0.0) AS cm_labour_cost, coalesce(cm_parts_cost, 0.0) AS cm_parts_cost,
    coalesce(age_months, 0.0) AS age_months, coalesce(mileage_km, 0.0) AS mileage_km
  FROM allrows
), summary AS (SELECT subsystem, min(source) AS source, count(*) AS history_rows, min(event_ts) AS first_ts, max(event_ts) AS last_ts FROM fh GROUP BY subsystem),
attached AS (
  SELECT r.request_id, r.subsystem_name, s.source, s.history_rows, s.first_ts, s.last_ts,
    CASE WHEN v.error IS NOT NULL THEN v.error WHEN s.subsystem IS NULL THEN 'no_history'
         WHEN NOT EXISTS (SELECT 1 FROM catalog c WHERE c.name = r.subsystem_name) THEN 'no_model' END AS error,
    v.span_months, v.start_day
  FROM resolved r JOIN outcome v USING (request_id) LEFT JOIN summary s ON s.subsystem = r.subsystem_name
)
SELECT request_id, subsystem_name, source, history_rows, first_ts, last_ts, error FROM attached
