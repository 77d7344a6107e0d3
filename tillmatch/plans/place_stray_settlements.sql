-- Settlement lines without a usable store or day, and where they most likely belong.
WITH lines AS (
    SELECT DISTINCT source_file, row_no, entry_no, reference, CAST(amount AS DECIMAL(18, 2)) AS ledger_amount, cost_center,
           NULLIF(string_split(reference, ' ')[2], '') AS store, entry_date AS day
    FROM ledger_entries WHERE regexp_matches(reference, '^[Pp][Ee][Dd][Ii][Dd][Oo][Ss][Yy][Aa]')
), placed AS (
    SELECT * FROM lines WHERE starts_with(reference, 'PedidosYa') AND store IS NOT NULL AND day IS NOT NULL
), usual AS (
    SELECT cost_center, store FROM placed WHERE cost_center IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY cost_center ORDER BY COUNT(*) DESC, store) = 1
), tickets AS (
    SELECT DISTINCT source_file, row_no, regexp_replace(store, '\.0$', '') AS store, CAST(order_ts AS DATE) AS day,
           CAST(final_price AS DECIMAL(18, 2)) AS amount
    FROM pos_tickets WHERE order_type = 'H' AND order_status = 'Completed'
), days AS (
    SELECT store, day, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18, 2)) AS pos_total,
           (store, day) NOT IN (SELECT (store, day) FROM placed) AS is_open
    FROM tickets WHERE day IS NOT NULL GROUP BY 1, 2
), stray AS (
    SELECT l.* REPLACE (COALESCE(l.store, u.store) AS store)
    FROM lines l LEFT JOIN usual u USING (cost_center)
    WHERE NOT (starts_with(l.reference, 'PedidosYa') AND l.store IS NOT NULL AND l.day IS NOT NULL)
), proposed AS (
    SELECT s.* REPLACE (COALESCE(s.day, d.day) AS day)
    FROM stray s LEFT JOIN days d ON s.day IS NULL AND d.store = s.store AND d.is_open AND s.ledger_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.source_file, s.row_no ORDER BY ABS(d.pos_total - s.ledger_amount), d.day) = 1
)
SELECT p.source_file, p.row_no, p.entry_no, p.reference, p.ledger_amount, p.store, p.day, d.pos_total, COALESCE(d.is_open, FALSE) AS is_open
FROM proposed p LEFT JOIN days d ON d.store = p.store AND d.day = p.day
