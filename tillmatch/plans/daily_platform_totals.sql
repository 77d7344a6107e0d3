-- Active mapped platform sales per store code and order day.
SELECT regexp_replace(d.store_code, '\.0$', '') AS store, CAST(o.received_at AS DATE) AS day,
       CAST(COALESCE(SUM(CAST(o.subtotal AS DECIMAL(18, 2))), 0) AS DECIMAL(18, 2)) AS platform_total,
       COUNT(*) AS orders
FROM delivery_orders o JOIN store_directory d ON o.restaurant_name = d.store_name
WHERE d.store_code IS NOT NULL AND (o.order_status IS NULL OR o.order_status <> 'Cancelled')
  AND o.received_at IS NOT NULL
GROUP BY ALL
