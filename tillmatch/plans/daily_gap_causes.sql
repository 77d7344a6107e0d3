-- Each store-day's gap between till and platform, split by what became of its
-- tickets and orders.
WITH tickets AS (
    SELECT DISTINCT regexp_replace(store, '\.0$', '') AS store, CAST(order_ts AS DATE) AS day, order_ts AS ts,
           CAST(order_number AS VARCHAR) AS order_id, CAST(final_price AS DECIMAL(18, 2)) AS amount,
           CASE WHEN regexp_matches(comments, '^[^;\n\r]*;') THEN regexp_extract(comments, '^([^;\n\r]*);', 1) END AS order_ref,
           source_file, row_no
    FROM pos_tickets WHERE order_type = 'H' AND order_status = 'Completed'
), orders AS (
    SELECT CAST(order_id AS VARCHAR) AS id, restaurant_name, CAST(received_at AS DATE) AS day,
           COALESCE(order_status, '') = 'Cancelled' AS cancelled, CAST(subtotal AS DECIMAL(18, 2)) AS amount
    FROM delivery_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, source_file DESC, row_no DESC) = 1
), claims AS (
    SELECT *, row_number() OVER (PARTITION BY order_ref ORDER BY ts NULLS LAST, source_file, row_no) AS claim FROM tickets
), named AS (
    SELECT CASE WHEN t.order_ref IS NULL THEN 'no_ref' WHEN o.id IS NULL THEN 'unknown_ref' WHEN o.cancelled THEN 'cancelled'
                WHEN t.claim = 1 THEN 'matched' ELSE 'repeat_ref' END AS outcome,
           t.store, t.day, t.order_id, t.order_ref, o.id, t.amount AS pos_amount, o.amount AS order_amount
    FROM claims t LEFT JOIN orders o ON t.order_ref = o.id
), found AS (
    SELECT outcome, store, day, order_id, order_ref, id, pos_amount, CASE WHEN outcome = 'matched' THEN order_amount END AS platform_amount
    FROM named
    UNION ALL
    SELECT 'no_ticket', (SELECT MIN(regexp_replace(d.store_code, '\.0$', '')) FROM store_directory d WHERE d.store_name = o.restaurant_name),
           o.day, NULL, NULL, o.id, NULL, o.amount
    FROM orders o WHERE NOT o.cancelled AND o.id NOT IN (SELECT order_ref FROM tickets WHERE order_ref IS NOT NULL)
), differences AS (
    SELECT outcome, store, day, COALESCE(pos_amount, 0) - COALESCE(platform_amount, 0) AS variance FROM found
)
SELECT store, day, CAST(SUM(variance) AS DECIMAL(18, 2)) AS gap,
       CAST(COALESCE(SUM(variance) FILTER (outcome = 'matched'), 0) AS DECIMAL(18, 2)) AS price_difference,
       CAST(COALESCE(SUM(variance) FILTER (outcome = 'repeat_ref'), 0) AS DECIMAL(18, 2)) AS repeated_charge,
       CAST(COALESCE(SUM(variance) FILTER (outcome = 'cancelled'), 0) AS DECIMAL(18, 2)) AS cancelled_charge,
       CAST(COALESCE(SUM(variance) FILTER (outcome IN ('no_ref', 'unknown_ref')), 0) AS DECIMAL(18, 2)) AS no_known_order,
       CAST(COALESCE(SUM(variance) FILTER (outcome = 'no_ticket'), 0) AS DECIMAL(18, 2)) AS no_ticket
FROM differences GROUP BY store, day
