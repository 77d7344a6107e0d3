-- Rows whose amounts or times the flows cannot use, one row per failing column.
WITH payments AS (
    SELECT * FROM (SELECT *, MAX(row_no) OVER (PARTITION BY source_file) AS last_row FROM pos_payments)
    WHERE row_no < last_row AND tender_type = 'PedidosYa'
), failures AS (
    SELECT 'pos_payments' AS table_name, source_file, row_no, 'payment_amount' AS column_name,
           payment_amount AS value
    FROM payments
    WHERE NOT COALESCE(regexp_full_match(payment_amount, '-?[0-9]+(\.[0-9]+)?'), false)
    UNION ALL
    SELECT 'pos_payments', source_file, row_no, 'closed_at', closed_at
    FROM payments WHERE try_strptime(closed_at, '%Y-%m-%d %H:%M:%S') IS NULL
    UNION ALL
    SELECT 'delivery_export_es', source_file, row_no, 'order_total', order_total
    FROM delivery_export_es
    WHERE TRY_CAST(replace(replace(order_total, '.', ''), ',', '.') AS DECIMAL(18, 2)) IS NULL
    UNION ALL
    SELECT 'delivery_export_es', source_file, row_no, 'order_date', order_date
    FROM delivery_export_es WHERE try_strptime(order_date, '%d/%m/%Y %H:%M:%S') IS NULL
    UNION ALL
    SELECT 'delivery_orders', source_file, row_no, 'received_at', NULL FROM delivery_orders WHERE received_at IS NULL
    UNION ALL
    SELECT 'delivery_orders', source_file, row_no, 'subtotal', NULL FROM delivery_orders WHERE subtotal IS NULL
    UNION ALL
    SELECT 'pos_tickets', source_file, row_no, 'order_ts', NULL FROM pos_tickets
    WHERE order_type = 'H' AND order_ts IS NULL
    UNION ALL
    SELECT 'pos_tickets', source_file, row_no, 'final_price', NULL FROM pos_tickets
    WHERE order_type = 'H' AND final_price IS NULL
    UNION ALL
    SELECT 'ledger_entries', source_file, row_no, 'entry_date', NULL FROM ledger_entries
    WHERE starts_with(reference, 'PedidosYa') AND entry_date IS NULL
    UNION ALL
    SELECT 'ledger_entries', source_file, row_no, 'amount', NULL FROM ledger_entries
    WHERE starts_with(reference, 'PedidosYa') AND amount IS NULL
)
SELECT DISTINCT * FROM failures
