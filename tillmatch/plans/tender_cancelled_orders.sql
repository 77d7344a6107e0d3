-- Spanish-layout platform orders whose status is 'Cancelado'.
SELECT TRY_CAST(replace(replace(replace(order_total, ' Resto', ''), '.', ''), ',', '.') AS DECIMAL(18, 2)) AS amount,
       replace(local_name, ' Resto', '') AS store,
       replace(restaurant_id, ' Resto', '') AS restaurant_id,
       replace(order_id, ' Resto', '') AS order_id,
       replace(cancelled_at, ' Resto', '') AS cancelled_at,
       replace(cancel_reason, ' Resto', '') AS cancel_reason,
       replace(cancel_type, ' Resto', '') AS cancel_type
FROM delivery_export_es WHERE replace(order_status, ' Resto', '') = 'Cancelado'
