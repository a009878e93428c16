-- Model folders missing files their metadata says should exist.
WITH meta_files AS (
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
), expected AS (
  SELECT folder, subsystem, 'scaler_X.pkl' AS name FROM meta
  UNION ALL SELECT folder, subsystem, 'scaler_y.pkl' FROM meta
  UNION ALL SELECT folder, subsystem, 'model.h5' FROM meta WHERE model_type = 'LSTM'
  UNION ALL SELECT folder, subsystem, 'rf_model.pkl' FROM meta WHERE rf_mae IS NOT NULL OR rf_r2 IS NOT NULL
  UNION ALL SELECT folder, subsystem, 'ml_scaler.pkl' FROM meta WHERE rf_mae IS NOT NULL OR rf_r2 IS NOT NULL
  UNION ALL SELECT folder, subsystem, 'xgb_model.pkl' FROM meta WHERE xgb_mae IS NOT NULL OR xgb_r2 IS NOT NULL
)
SELECT folder, subsystem, list_sort(list(name)) AS missing
FROM expected e WHERE NOT EXISTS (SELECT 1 FROM model_files f WHERE f.path = e.folder || '/' || e.name)
GROUP BY folder, subsystem
