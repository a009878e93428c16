-- Winner of each current subsystem with saved metadata, by name.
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
), best AS (
  SELECT path, subsystem,
    CASE WHEN model_type = 'ML_ONLY' THEN (CASE WHEN coalesce(xgb_r2, -1) > coalesce(rf_r2, -1) THEN 'XGBoost' ELSE 'Random Forest' END)
         ELSE (CASE
           WHEN rf_r2 IS NOT NULL AND (test_r2 IS NULL OR rf_r2 > test_r2) AND (xgb_r2 IS NULL OR rf_r2 >= xgb_r2) THEN 'Random Forest'
           WHEN xgb_r2 IS NOT NULL AND (test_r2 IS NULL OR xgb_r2 > test_r2) AND (rf_r2 IS NULL OR xgb_r2 > rf_r2) THEN 'XGBoost'
           ELSE 'LSTM' END) END AS best_model,
    model_type, test_r2, test_mae, rf_r2, rf_mae, xgb_r2, xgb_mae, ml_train_samples
  FROM meta
), best2 AS (
  SELECT path, subsystem, best_model,
    CASE best_model WHEN 'LSTM' THEN test_mae WHEN 'Random Forest' THEN rf_mae ELSE xgb_mae END AS mae,
    CASE best_model WHEN 'LSTM' THEN test_r2 WHEN 'Random Forest' THEN rf_r2 ELSE xgb_r2 END AS r2,
    CASE WHEN model_type = 'ML_ONLY' THEN 'tiny'
         WHEN ml_train_samples IS NULL THEN NULL
         WHEN ml_train_samples < 10 THEN 'tiny' WHEN ml_train_samples < 30 THEN 'low' ELSE 'normal' END AS data_note
  FROM best
), subs AS (SELECT subsystem, CAST(row_number() OVER (ORDER BY subsystem) AS INTEGER) AS position, count(*) AS rows FROM prepared WHERE subsystem IS NOT NULL GROUP BY subsystem), board AS (SELECT s.subsystem, b.best_model AS model, b.mae, b.r2, b.data_note FROM subs s JOIN best2 b ON b.path = 'models/' || s.subsystem || '_cost_model/metadata.json')
SELECT * FROM board ORDER BY subsystem
