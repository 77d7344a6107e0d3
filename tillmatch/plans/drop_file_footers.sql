-- POS payment lines without the last line of each file.
SELECT source_file, row_no, tender_type, payment_amount, closed_at, employee, account_number
FROM (SELECT *, MAX(row_no) OVER (PARTITION BY source_file) AS last_row FROM pos_payments)
WHERE row_no < last_row
