-- Platform sales per store and day as first reported, by exports of the order's
-- day or the day after, and as they stand now, where the two differ.
WITH first_orders AS (
    SELECT * FROM delivery_orders
    WHERE CAST(exported_at AS DATE) <= CAST(received_at AS DATE) + 1
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, source_file DESC, row_no DESC) = 1
), current_orders AS (
    SELECT * FROM delivery_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, source_file DESC, row_no DESC) = 1
), versions AS (
    SELECT 'first' AS version, * FROM first_orders UNION ALL SELECT 'current', * FROM current_orders
), days AS (
    SELECT regexp_replace(d.store_code, '\.0$', '') AS store, CAST(v.received_at AS DATE) AS day,
           COALESCE(SUM(CAST(v.subtotal AS DECIMAL(18, 2))) FILTER (v.version = 'first'), 0) AS first_total,
           COALESCE(SUM(CAST(v.subtotal AS DECIMAL(18, 2))) FILTER (v.version = 'current'), 0) AS current_total,
           COUNT(*) FILTER (v.version = 'first') AS first_orders, COUNT(*) FILTER (v.version = 'current') AS current_orders
    FROM versions v JOIN store_directory d ON v.restaurant_name = d.store_name
    WHERE d.store_code IS NOT NULL AND v.received_at IS NOT NULL AND (v.order_status IS NULL OR v.order_status <> 'Cancelled')
    GROUP BY 1, 2
)
SELECT store, day, CAST(first_total AS DECIMAL(18, 2)) AS first_total, CAST(current_total AS DECIMAL(18, 2)) AS current_total,
       CAST(current_total - first_total AS DECIMAL(18, 2)) AS change, first_orders, current_orders
FROM days WHERE first_total <> current_total OR first_orders <> current_orders
