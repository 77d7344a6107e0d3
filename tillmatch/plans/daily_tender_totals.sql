-- Platform-tender POS takings per store and day.
WITH lines AS (
    SELECT *, string_split(source_file, '/') AS parts,
           row_no < MAX(row_no) OVER (PARTITION BY source_file) AS kept
    FROM pos_payments
), tenders AS (
    SELECT CASE WHEN len(parts) >= 4 THEN parts[len(parts) - 1]
                ELSE regexp_replace(parts[len(parts)], '\.csv$', '') END AS store,
           CAST(try_strptime(closed_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
           CAST(payment_amount AS DECIMAL(18, 2)) AS amount
    FROM lines WHERE kept AND tender_type = 'PedidosYa'
)
SELECT store, day, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18, 2)) AS pos_total, COUNT(*) AS payments
FROM tenders WHERE day IS NOT NULL GROUP BY ALL
