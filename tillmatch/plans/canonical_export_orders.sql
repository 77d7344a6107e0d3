-- Spanish-layout platform orders cleaned of ' Resto' and parsed.
SELECT replace(local_name, ' Resto', '') AS store,
       replace(restaurant_id, ' Resto', '') AS restaurant_id,
       replace(order_id, ' Resto', '') AS order_id,
       TRY_CAST(replace(replace(order_total, '.', ''), ',', '.') AS DECIMAL(18, 2)) AS amount,
       try_strptime(order_date, '%d/%m/%Y %H:%M:%S') AS ts,
       CAST(try_strptime(order_date, '%d/%m/%Y %H:%M:%S') AS DATE) AS day,
       strftime(try_strptime(order_date, '%d/%m/%Y %H:%M:%S'), '%H:%M:%S') AS time,
       order_status AS status,
       (order_status IS NULL OR order_status <> 'Cancelado') AS active,
       replace(cancelled_at, ' Resto', '') AS cancelled_at,
       replace(cancel_reason, ' Resto', '') AS cancel_reason,
       replace(cancel_type, ' Resto', '') AS cancel_type,
       source_file, row_no
FROM delivery_export_es
