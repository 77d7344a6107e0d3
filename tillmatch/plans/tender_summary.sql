-- Per POS store and day, platform-tender payments beside active platform orders.
WITH lines AS (
    SELECT *, string_split(source_file, '/') AS parts,
           row_no < MAX(row_no) OVER (PARTITION BY source_file) AS kept
    FROM pos_payments
), pos AS (
    SELECT store, day, COALESCE(SUM(amount), 0) AS total FROM (
        SELECT CASE WHEN len(parts) >= 4 THEN parts[len(parts) - 1]
                    ELSE regexp_replace(parts[len(parts)], '\.csv$', '') END AS store,
               CAST(try_strptime(closed_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
               CAST(payment_amount AS DECIMAL(18, 2)) AS amount
        FROM lines WHERE kept AND tender_type = 'PedidosYa'
    ) WHERE day IS NOT NULL GROUP BY ALL
), platform AS (
    SELECT store, day, COALESCE(SUM(amount), 0) AS total FROM (
        SELECT replace(local_name, ' Resto', '') AS store,
               CAST(try_strptime(order_date, '%d/%m/%Y %H:%M:%S') AS DATE) AS day,
               TRY_CAST(replace(replace(order_total, '.', ''), ',', '.') AS DECIMAL(18, 2)) AS amount
        FROM delivery_export_es WHERE order_status IS NULL OR order_status <> 'Cancelado'
    ) WHERE day IS NOT NULL GROUP BY ALL
)
SELECT s.store, s.day, CAST(s.total AS DECIMAL(18, 2)) AS pos_total,
       p.store AS platform_store, p.day AS platform_day, CAST(p.total AS DECIMAL(18, 2)) AS platform_total,
       CAST(NULL AS DECIMAL(18, 2)) AS discount,
       CAST(s.total - COALESCE(p.total, 0) AS DECIMAL(18, 2)) AS variance,
       CAST(s.total - p.total - (s.total - COALESCE(p.total, 0)) AS DECIMAL(18, 2)) AS residual
FROM pos s LEFT JOIN platform p ON s.store = p.store AND s.day = p.day
