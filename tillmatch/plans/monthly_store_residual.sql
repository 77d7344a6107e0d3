-- Per store code and month: ledger, platform and POS totals, ledger minus
-- platform (fee_gap) and POS minus platform (till_gap).
WITH ledger AS (
    SELECT string_split(reference, ' ')[2] AS store, entry_date AS day,
           CAST(amount AS DECIMAL(18, 2)) AS amount, 'ledger' AS source
    FROM ledger_entries WHERE starts_with(reference, 'PedidosYa')
), platform AS (
    SELECT regexp_replace(d.store_code, '\.0$', '') AS store, CAST(o.received_at AS DATE) AS day,
           CAST(o.subtotal AS DECIMAL(18, 2)) AS amount, 'platform' AS source
    FROM delivery_orders o JOIN store_directory d ON o.restaurant_name = d.store_name
    WHERE d.store_code IS NOT NULL AND (o.order_status IS NULL OR o.order_status <> 'Cancelled')
), pos AS (
    SELECT regexp_replace(store, '\.0$', '') AS store, CAST(order_ts AS DATE) AS day,
           CAST(final_price AS DECIMAL(18, 2)) AS amount, 'pos' AS source
    FROM pos_tickets WHERE order_type = 'H' AND order_status = 'Completed'
), totals AS (
    SELECT store, CAST(date_trunc('month', day) AS DATE) AS month,
           COUNT(*) FILTER (WHERE source = 'ledger') AS ledger_lines,
           CAST(COALESCE(SUM(amount) FILTER (WHERE source = 'ledger'), 0) AS DECIMAL(18, 2)) AS ledger_total,
           CAST(COALESCE(SUM(amount) FILTER (WHERE source = 'platform'), 0) AS DECIMAL(18, 2)) AS platform_total,
           CAST(COALESCE(SUM(amount) FILTER (WHERE source = 'pos'), 0) AS DECIMAL(18, 2)) AS pos_total
    FROM (SELECT * FROM ledger UNION ALL SELECT * FROM platform UNION ALL SELECT * FROM pos)
    WHERE store IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT *, CAST(ledger_total - platform_total AS DECIMAL(18, 2)) AS fee_gap,
       CAST(pos_total - platform_total AS DECIMAL(18, 2)) AS till_gap
FROM totals
