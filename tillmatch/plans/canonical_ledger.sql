-- Platform settlement lines of the ledger, store code split out of the reference.
SELECT
    entry_date AS day,
    string_split(reference, ' ')[2] AS store,
    CAST(amount AS DECIMAL(18, 2)) AS ledger_amount,
    entry_no,
    reference,
    source_file,
    row_no
FROM ledger_entries
WHERE starts_with(reference, 'PedidosYa')
