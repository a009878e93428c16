-- Per-column rows, nulls, NaN, negatives and distinct values of every exported row.
SELECT 'work_order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE work_order_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS negatives, count(DISTINCT work_order_id) AS distinct_values FROM work_orders
UNION ALL
SELECT 'unit_number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE unit_number IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS negatives, count(DISTINCT unit_number) AS distinct_values FROM work_orders
UNION ALL
SELECT 'job_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE job_code IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS negatives, count(DISTINCT job_code) AS distinct_values FROM work_orders
UNION ALL
SELECT 'truncated_job_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE truncated_job_code IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS negatives, count(DISTINCT truncated_job_code) AS distinct_values FROM work_orders
UNION ALL
SELECT 'job_open_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE job_open_date IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS negatives, count(DISTINCT job_open_date) AS distinct_values FROM work_orders
UNION ALL
SELECT 'job_description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE job_description IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS negatives, count(DISTINCT job_description) AS distinct_values FROM work_orders
UNION ALL
SELECT 'job_reason' AS column_name, count(*) AS rows, count(*) FILTER (WHERE job_reason IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS negatives, count(DISTINCT job_reason) AS distinct_values FROM work_orders
UNION ALL
SELECT 'labor_cost' AS column_name, count(*) AS rows, count(*) FILTER (WHERE labor_cost IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(labor_cost)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE labor_cost < 0) AS BIGINT) AS negatives, count(DISTINCT labor_cost) AS distinct_values FROM work_orders
UNION ALL
SELECT 'part_cost' AS column_name, count(*) AS rows, count(*) FILTER (WHERE part_cost IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(part_cost)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE part_cost < 0) AS BIGINT) AS negatives, count(DISTINCT part_cost) AS distinct_values FROM work_orders
UNION ALL
SELECT 'other_cost' AS column_name, count(*) AS rows, count(*) FILTER (WHERE other_cost IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(other_cost)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE other_cost < 0) AS BIGINT) AS negatives, count(DISTINCT other_cost) AS distinct_values FROM work_orders
UNION ALL
SELECT 'updated_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE updated_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS negatives, count(DISTINCT updated_at) AS distinct_values FROM work_orders
