-- Lines of split payment downloads, each part's last line dropped, named by their merged file.
SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) || '.csv' AS merged_file,
       tender_type, payment_amount, closed_at, employee, account_number
FROM (SELECT *, MAX(row_no) OVER (PARTITION BY source_file) AS last_row FROM pos_payments)
WHERE row_no < last_row AND len(string_split(source_file, '/')) >= 4
