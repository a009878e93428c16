-- Buses of current orders that get no latest reading: not listed, or listed without one.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY updated_at DESC) = 1), u AS (
  SELECT unit_number, count(*) AS orders FROM cur WHERE unit_number IS NOT NULL GROUP BY 1
), d AS (SELECT unit_number, bool_or(km_2025 IS NOT NULL) AS has_reading FROM distance_driven GROUP BY 1)
SELECT u.unit_number, CASE WHEN d.unit_number IS NULL THEN 'no_unit' ELSE 'no_reading' END AS reason, u.orders
FROM u LEFT JOIN d USING (unit_number)
WHERE d.unit_number IS NULL OR NOT d.has_reading
