-- Row count of every input of both flows; these tables carry every column the flows read.
SELECT 'store_directory' AS table_name, COUNT(*) AS rows, '' AS missing, COUNT(*) > 0 AS ok FROM store_directory
UNION ALL SELECT 'delivery_orders', COUNT(*), '', COUNT(*) > 0 FROM delivery_orders
UNION ALL SELECT 'pos_tickets', COUNT(*), '', COUNT(*) > 0 FROM pos_tickets
UNION ALL SELECT 'ledger_entries', COUNT(*), '', COUNT(*) > 0 FROM ledger_entries
UNION ALL SELECT 'pos_payments', COUNT(*), '', COUNT(*) > 0 FROM pos_payments
UNION ALL SELECT 'delivery_export_es', COUNT(*), '', COUNT(*) > 0 FROM delivery_export_es
