-- Restaurant-days that rows exported after 2025-06-01 00:00:00 reach back into.
SELECT restaurant_name, CAST(received_at AS DATE) AS day, COUNT(*) AS late_rows,
       MIN(exported_at) AS first_export
FROM delivery_orders
WHERE exported_at > TIMESTAMP '2025-06-01 00:00:00'
  AND CAST(received_at AS DATE) < DATE '2025-06-01'
GROUP BY ALL
