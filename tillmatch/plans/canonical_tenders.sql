-- POS payment lines without each file's last line, tagged with their store and parsed.
WITH lines AS (
    SELECT *, string_split(source_file, '/') AS parts,
           row_no < MAX(row_no) OVER (PARTITION BY source_file) AS kept
    FROM pos_payments
)
SELECT CASE WHEN len(parts) >= 4 THEN parts[len(parts) - 1]
            ELSE regexp_replace(parts[len(parts)], '\.csv$', '') END AS store,
       tender_type AS tender,
       CASE WHEN regexp_full_match(payment_amount, '-?[0-9]+(\.[0-9]+)?')
            THEN CAST(payment_amount AS DECIMAL(18, 2)) END AS amount,
       try_strptime(closed_at, '%Y-%m-%d %H:%M:%S') AS ts,
       CAST(try_strptime(closed_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
       strftime(try_strptime(closed_at, '%Y-%m-%d %H:%M:%S'), '%H:%M:%S') AS time,
       employee,
       regexp_replace(account_number, '\.0$', '') AS order_id,
       source_file, row_no
FROM lines WHERE kept
