-- The Spanish platform export with every ' Resto' deleted from each text cell.
SELECT replace(local_name, ' Resto', '') AS local_name, replace(restaurant_id, ' Resto', '') AS restaurant_id,
       replace(order_id, ' Resto', '') AS order_id, replace(order_date, ' Resto', '') AS order_date,
       replace(order_total, ' Resto', '') AS order_total, replace(order_status, ' Resto', '') AS order_status,
       replace(cancelled_at, ' Resto', '') AS cancelled_at, replace(cancel_reason, ' Resto', '') AS cancel_reason,
       replace(cancel_type, ' Resto', '') AS cancel_type, replace(source_file, ' Resto', '') AS source_file, row_no
FROM delivery_export_es
