-- Mapped platform orders that count as sales: status null or not 'Cancelled'.
SELECT regexp_replace(d.store_code, '\.0$', '') AS store, o.restaurant_name AS store_name,
       CAST(o.order_id AS VARCHAR) AS order_id, o.received_at AS ts, CAST(o.received_at AS DATE) AS day,
       strftime(o.received_at, '%H:%M:%S') AS time, o.order_status AS status,
       CAST(o.subtotal AS DECIMAL(18, 2)) AS amount, o.cancellation_reason AS cancel_reason,
       o.cancellation_owner AS cancel_owner, o.source_file, o.row_no
FROM delivery_orders o JOIN store_directory d ON o.restaurant_name = d.store_name
WHERE d.store_code IS NOT NULL AND (o.order_status IS NULL OR o.order_status <> 'Cancelled')
