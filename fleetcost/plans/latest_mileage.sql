-- Current orders left-joined to the latest yearly odometer column of their bus.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY updated_at DESC) = 1)
SELECT cur.work_order_id, cur.unit_number, d.km_2025 AS mileage_km
FROM cur LEFT JOIN distance_driven d ON d.unit_number = cur.unit_number
