-- Export lines that occur on more than one row of their table.
SELECT 'delivery_orders' AS table_name, source_file, row_no, COUNT(*) AS copies FROM delivery_orders GROUP BY ALL HAVING COUNT(*) > 1
UNION ALL
SELECT 'pos_tickets', source_file, row_no, COUNT(*) FROM pos_tickets GROUP BY ALL HAVING COUNT(*) > 1
UNION ALL
SELECT 'ledger_entries', source_file, row_no, COUNT(*) FROM ledger_entries GROUP BY ALL HAVING COUNT(*) > 1
UNION ALL
SELECT 'pos_payments', source_file, row_no, COUNT(*) FROM pos_payments GROUP BY ALL HAVING COUNT(*) > 1
UNION ALL
SELECT 'delivery_export_es', source_file, row_no, COUNT(*) FROM delivery_export_es GROUP BY ALL HAVING COUNT(*) > 1
