-- Which store-days the ledger, the platform and the POS each cover.
WITH ledger AS (
    SELECT string_split(reference, ' ')[2] AS store, entry_date AS day, COUNT(*) AS n
    FROM ledger_entries WHERE starts_with(reference, 'PedidosYa') GROUP BY ALL
), platform AS (
    SELECT regexp_replace(d.store_code, '\.0$', '') AS store, CAST(o.received_at AS DATE) AS day, COUNT(*) AS n
    FROM delivery_orders o JOIN store_directory d ON o.restaurant_name = d.store_name
    WHERE d.store_code IS NOT NULL AND (o.order_status IS NULL OR o.order_status <> 'Cancelled') GROUP BY ALL
), pos AS (
    SELECT regexp_replace(store, '\.0$', '') AS store, CAST(order_ts AS DATE) AS day, COUNT(*) AS n
    FROM pos_tickets WHERE order_type = 'H' AND order_status = 'Completed' GROUP BY ALL
), keys AS (
    SELECT store, day FROM ledger UNION SELECT store, day FROM platform UNION SELECT store, day FROM pos
)
SELECT k.store, k.day, COALESCE(l.n, 0) AS ledger_lines, COALESCE(p.n, 0) AS platform_orders,
       COALESCE(s.n, 0) AS pos_orders, COALESCE(l.n, 0) > 0 AS in_ledger, COALESCE(p.n, 0) > 0 AS in_platform,
       COALESCE(s.n, 0) > 0 AS in_pos
FROM keys k
LEFT JOIN ledger l ON k.store = l.store AND k.day = l.day
LEFT JOIN platform p ON k.store = p.store AND k.day = p.day
LEFT JOIN pos s ON k.store = s.store AND k.day = s.day
WHERE k.store IS NOT NULL AND k.day IS NOT NULL
