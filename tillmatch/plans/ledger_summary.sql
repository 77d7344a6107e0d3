-- Each platform settlement line beside its store-day's platform total, the
-- POS-minus-platform variance and the residual left unexplained.
WITH ledger AS (
    SELECT entry_date AS day, string_split(reference, ' ')[2] AS store,
           CAST(amount AS DECIMAL(18, 2)) AS ledger_amount
    FROM ledger_entries WHERE starts_with(reference, 'PedidosYa')
), platform AS (
    SELECT regexp_replace(d.store_code, '\.0$', '') AS store, CAST(o.received_at AS DATE) AS day,
           COALESCE(SUM(CAST(o.subtotal AS DECIMAL(18, 2))), 0) AS total
    FROM delivery_orders o JOIN store_directory d ON o.restaurant_name = d.store_name
    WHERE d.store_code IS NOT NULL AND (o.order_status IS NULL OR o.order_status <> 'Cancelled')
      AND o.received_at IS NOT NULL
    GROUP BY ALL
), pos AS (
    SELECT regexp_replace(store, '\.0$', '') AS store, CAST(order_ts AS DATE) AS day,
           COALESCE(SUM(CAST(final_price AS DECIMAL(18, 2))), 0) AS total
    FROM pos_tickets
    WHERE order_type = 'H' AND order_status = 'Completed' AND order_ts IS NOT NULL
    GROUP BY ALL
), joined AS (
    SELECT l.day, l.store, l.ledger_amount, p.day AS platform_day, p.store AS platform_store,
           p.total AS platform_total,
           CASE WHEN p.total IS NULL AND s.total IS NULL THEN NULL
                ELSE COALESCE(s.total, 0) - COALESCE(p.total, 0) END AS variance
    FROM ledger l
    LEFT JOIN platform p ON l.store = p.store AND l.day = p.day
    LEFT JOIN pos s ON l.store = s.store AND l.day = s.day
)
SELECT day, store, ledger_amount, platform_day, platform_store,
       CAST(platform_total AS DECIMAL(18, 2)) AS platform_total,
       CAST(variance AS DECIMAL(18, 2)) AS variance,
       CAST(ledger_amount - platform_total - variance AS DECIMAL(18, 2)) AS residual
FROM joined
