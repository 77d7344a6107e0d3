-- Platform ledger lines whose reference is not the platform name and exactly one code.
SELECT source_file, row_no, reference, CAST(len(string_split(reference, ' ')) AS BIGINT) AS tokens,
       string_split(reference, ' ')[2] AS store
FROM ledger_entries
WHERE starts_with(reference, 'PedidosYa') AND len(string_split(reference, ' ')) <> 2
