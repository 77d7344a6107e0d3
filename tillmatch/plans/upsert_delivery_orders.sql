-- The latest version of each platform order: greatest exported_at, then source_file, then row_no.
SELECT order_id, restaurant_name, received_at, order_status, subtotal, cancellation_reason,
       cancellation_owner, payment_method, exported_at, source_file, row_no
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id ORDER BY exported_at DESC, source_file DESC, row_no DESC) AS version_rank
    FROM delivery_orders
)
WHERE version_rank = 1
