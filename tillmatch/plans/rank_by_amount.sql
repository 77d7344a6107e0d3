-- Position of every order within its side, store and day by amount.
WITH sides AS (
    SELECT 'pos' AS side, regexp_replace(store, '\.0$', '') AS store, CAST(order_ts AS DATE) AS day,
           order_number AS num, order_ts AS ts, CAST(order_number AS VARCHAR) AS order_id,
           CAST(final_price AS DECIMAL(18, 2)) AS amount, source_file, row_no
    FROM pos_tickets WHERE order_type = 'H' AND order_status = 'Completed'
    UNION ALL
    SELECT 'platform', regexp_replace(d.store_code, '\.0$', ''), CAST(o.received_at AS DATE),
           o.order_id, o.received_at, CAST(o.order_id AS VARCHAR),
           CAST(o.subtotal AS DECIMAL(18, 2)), o.source_file, o.row_no
    FROM delivery_orders o JOIN store_directory d ON o.restaurant_name = d.store_name
    WHERE d.store_code IS NOT NULL AND (o.order_status IS NULL OR o.order_status <> 'Cancelled')
)
SELECT side, store, day, order_id, amount, source_file, row_no,
       CAST(CASE WHEN day IS NULL THEN 0
                 ELSE row_number() OVER (PARTITION BY side, store, day ORDER BY amount DESC NULLS LAST, source_file, row_no) END AS BIGINT) AS rank
FROM sides
