-- Export delay in whole days after the job opened, in bands.
WITH v AS (
  SELECT CAST(floor(date_diff('microsecond', job_open_date, updated_at) / 86400000000.0) AS BIGINT) AS d
  FROM (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY work_order_id, updated_at) = 1) WHERE job_open_date IS NOT NULL
), b AS (
  SELECT CASE WHEN d < 0 THEN '<0' WHEN d <= 1 THEN '0-1' WHEN d <= 7 THEN '2-7' WHEN d <= 30 THEN '8-30'
              WHEN d <= 90 THEN '31-90' WHEN d <= 365 THEN '91-365' ELSE '>365' END AS band, d FROM v
)
SELECT band, count(*) AS rows, count(*) / (SELECT count(*) FROM v) AS share, max(d) AS max_delay_days FROM b GROUP BY band
