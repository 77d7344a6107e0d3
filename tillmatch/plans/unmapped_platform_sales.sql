-- Platform sales dropped because the restaurant name is not in the directory, per name.
SELECT o.restaurant_name,
       COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE o.order_status IS NULL OR o.order_status <> 'Cancelled') AS active_orders,
       CAST(COALESCE(SUM(CAST(o.subtotal AS DECIMAL(18, 2)))
            FILTER (WHERE o.order_status IS NULL OR o.order_status <> 'Cancelled'), 0) AS DECIMAL(18, 2)) AS active_total,
       MIN(CAST(o.received_at AS DATE)) AS first_day,
       MAX(CAST(o.received_at AS DATE)) AS last_day
FROM delivery_orders o
WHERE NOT EXISTS (
    SELECT 1 FROM store_directory d WHERE d.store_name = o.restaurant_name AND d.store_code IS NOT NULL
)
GROUP BY o.restaurant_name
