-- Days of the tender summary on which no store has an active platform order.
WITH lines AS (
    SELECT *, row_no < MAX(row_no) OVER (PARTITION BY source_file) AS kept FROM pos_payments
), days AS (
    SELECT DISTINCT CAST(try_strptime(closed_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS day
    FROM lines WHERE kept AND tender_type = 'PedidosYa'
)
SELECT day FROM days
WHERE day IS NOT NULL AND day NOT IN (
    SELECT CAST(try_strptime(order_date, '%d/%m/%Y %H:%M:%S') AS DATE) FROM delivery_export_es
    WHERE (order_status IS NULL OR order_status <> 'Cancelado')
      AND try_strptime(order_date, '%d/%m/%Y %H:%M:%S') IS NOT NULL
)
