-- Per store-day of the amount pairing: POS total minus platform total, and how
-- many pairs are two-sided or one-sided (pairs = the larger side's row count).
WITH platform AS (
    SELECT regexp_replace(d.store_code, '\.0$', '') AS store, CAST(o.received_at AS DATE) AS day,
           COALESCE(SUM(CAST(o.subtotal AS DECIMAL(18, 2))), 0) AS total, COUNT(*) AS n
    FROM delivery_orders o JOIN store_directory d ON o.restaurant_name = d.store_name
    WHERE d.store_code IS NOT NULL AND (o.order_status IS NULL OR o.order_status <> 'Cancelled')
      AND o.received_at IS NOT NULL
    GROUP BY ALL
), pos AS (
    SELECT regexp_replace(store, '\.0$', '') AS store, CAST(order_ts AS DATE) AS day,
           COALESCE(SUM(CAST(final_price AS DECIMAL(18, 2))), 0) AS total, COUNT(*) AS n
    FROM pos_tickets
    WHERE order_type = 'H' AND order_status = 'Completed' AND order_ts IS NOT NULL
    GROUP BY ALL
)
SELECT COALESCE(s.store, p.store) AS store, COALESCE(s.day, p.day) AS day,
       CAST(COALESCE(s.total, 0) - COALESCE(p.total, 0) AS DECIMAL(18, 2)) AS variance,
       greatest(COALESCE(s.n, 0), COALESCE(p.n, 0)) AS pairs,
       least(COALESCE(s.n, 0), COALESCE(p.n, 0)) AS two_sided,
       COALESCE(s.n, 0) - least(COALESCE(s.n, 0), COALESCE(p.n, 0)) AS pos_only,
       COALESCE(p.n, 0) - least(COALESCE(s.n, 0), COALESCE(p.n, 0)) AS platform_only
FROM pos s FULL JOIN platform p ON s.store = p.store AND s.day = p.day
