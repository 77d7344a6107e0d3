-- Store name of each POS payment file: its last path segment less the extension.
SELECT DISTINCT source_file, regexp_replace(string_split(source_file, '/')[-1], '\.[^.]*$', '') AS store
FROM pos_payments
