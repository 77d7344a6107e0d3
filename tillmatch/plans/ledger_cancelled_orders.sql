-- Mapped platform orders carrying a cancellation reason, whatever their status.
SELECT regexp_replace(d.store_code, '\.0$', '') AS store, o.restaurant_name AS store_name,
       o.received_at AS ts, CAST(o.order_id AS VARCHAR) AS order_id,
       CAST(o.subtotal AS DECIMAL(18, 2)) AS amount, o.cancellation_reason AS cancel_reason,
       o.cancellation_owner AS cancel_owner
FROM delivery_orders o JOIN store_directory d ON o.restaurant_name = d.store_name
WHERE d.store_code IS NOT NULL AND o.cancellation_reason IS NOT NULL
