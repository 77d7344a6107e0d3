-- Store-days of the tender chain with active platform sales but no platform-tender payment.
WITH lines AS (
    SELECT *, string_split(source_file, '/') AS parts,
           row_no < MAX(row_no) OVER (PARTITION BY source_file) AS kept
    FROM pos_payments
), pos AS (
    SELECT DISTINCT CASE WHEN len(parts) >= 4 THEN parts[len(parts) - 1]
                         ELSE regexp_replace(parts[len(parts)], '\.csv$', '') END AS store,
           CAST(try_strptime(closed_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS day
    FROM lines WHERE kept AND tender_type = 'PedidosYa'
), platform AS (
    SELECT store, day, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18, 2)) AS platform_total, COUNT(*) AS orders
    FROM (
        SELECT replace(local_name, ' Resto', '') AS store,
               CAST(try_strptime(order_date, '%d/%m/%Y %H:%M:%S') AS DATE) AS day,
               TRY_CAST(replace(replace(order_total, '.', ''), ',', '.') AS DECIMAL(18, 2)) AS amount
        FROM delivery_export_es WHERE order_status IS NULL OR order_status <> 'Cancelado'
    ) WHERE day IS NOT NULL GROUP BY ALL
)
SELECT p.* FROM platform p
WHERE NOT EXISTS (SELECT 1 FROM pos s WHERE s.store = p.store AND s.day = p.day)
