-- Active platform sales of the tender chain per store name and order day.
WITH orders AS (
    SELECT replace(local_name, ' Resto', '') AS store,
           CAST(try_strptime(order_date, '%d/%m/%Y %H:%M:%S') AS DATE) AS day,
           TRY_CAST(replace(replace(order_total, '.', ''), ',', '.') AS DECIMAL(18, 2)) AS amount
    FROM delivery_export_es WHERE order_status IS NULL OR order_status <> 'Cancelado'
)
SELECT store, day, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18, 2)) AS platform_total, COUNT(*) AS orders
FROM orders WHERE day IS NOT NULL GROUP BY ALL
