-- Store-days with two or more platform settlement lines.
SELECT string_split(reference, ' ')[2] AS store, entry_date AS day, COUNT(*) AS lines,
       CAST(SUM(CAST(amount AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS ledger_total
FROM ledger_entries
WHERE starts_with(reference, 'PedidosYa')
  AND string_split(reference, ' ')[2] IS NOT NULL AND entry_date IS NOT NULL
GROUP BY ALL
HAVING COUNT(*) >= 2
