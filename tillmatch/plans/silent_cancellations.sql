-- Mapped platform orders cancelled without a reason.
SELECT regexp_replace(d.store_code, '\.0$', '') AS store, o.restaurant_name AS store_name,
       CAST(o.order_id AS VARCHAR) AS order_id, o.received_at AS ts,
       CAST(o.subtotal AS DECIMAL(18, 2)) AS amount, o.source_file, o.row_no
FROM delivery_orders o JOIN store_directory d ON o.restaurant_name = d.store_name
WHERE d.store_code IS NOT NULL AND o.order_status = 'Cancelled' AND o.cancellation_reason IS NULL
