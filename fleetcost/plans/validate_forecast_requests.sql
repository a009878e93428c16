-- Each request's first error, span in months and parsed dates.
WITH valid AS (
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
)
SELECT * FROM outcome
