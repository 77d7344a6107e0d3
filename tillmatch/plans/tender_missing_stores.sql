-- Stores of the tender summary with no active platform order at all.
WITH lines AS (
    SELECT *, string_split(source_file, '/') AS parts,
           row_no < MAX(row_no) OVER (PARTITION BY source_file) AS kept
    FROM pos_payments
), pos AS (
    SELECT DISTINCT CASE WHEN len(parts) >= 4 THEN parts[len(parts) - 1]
                         ELSE regexp_replace(parts[len(parts)], '\.csv$', '') END AS store
    FROM lines
    WHERE kept AND tender_type = 'PedidosYa' AND try_strptime(closed_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT store FROM pos
WHERE store NOT IN (
    SELECT replace(local_name, ' Resto', '') FROM delivery_export_es
    WHERE order_status IS NULL OR order_status <> 'Cancelado'
)
