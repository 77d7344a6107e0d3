-- Completed delivery tickets whose comment names a platform order listed as cancelled.
WITH tickets AS (
    SELECT regexp_replace(store, '\.0$', '') AS store, CAST(order_ts AS DATE) AS day,
           CAST(order_number AS VARCHAR) AS pos_order_id,
           CASE WHEN strpos(split_part(comments, chr(10), 1), ';') > 0
                THEN split_part(split_part(comments, chr(10), 1), ';', 1) END AS order_ref,
           CAST(final_price AS DECIMAL(18, 2)) AS pos_amount, source_file, row_no
    FROM pos_tickets WHERE order_type = 'H' AND order_status = 'Completed'
), cancelled AS (
    SELECT DISTINCT CAST(o.order_id AS VARCHAR) AS order_id
    FROM delivery_orders o JOIN store_directory d ON o.restaurant_name = d.store_name
    WHERE d.store_code IS NOT NULL AND o.cancellation_reason IS NOT NULL
)
SELECT * FROM tickets WHERE order_ref IN (SELECT order_id FROM cancelled)
