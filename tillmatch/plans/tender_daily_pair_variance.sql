-- Per store-day of the tender pairing: summed differences and pairs by kind.
WITH lines AS (
    SELECT *, string_split(source_file, '/') AS parts,
           row_no < MAX(row_no) OVER (PARTITION BY source_file) AS kept
    FROM pos_payments
), pos AS (
    SELECT CASE WHEN len(parts) >= 4 THEN parts[len(parts) - 1]
                ELSE regexp_replace(parts[len(parts)], '\.csv$', '') END AS store,
           employee, try_strptime(closed_at, '%Y-%m-%d %H:%M:%S') AS ts,
           CAST(try_strptime(closed_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
           regexp_replace(account_number, '\.0$', '') AS order_id,
           CAST(payment_amount AS DECIMAL(18, 2)) AS amount, source_file, row_no
    FROM lines WHERE kept AND tender_type = 'PedidosYa'
), platform AS (
    SELECT replace(local_name, ' Resto', '') AS store, order_status AS status,
           try_strptime(order_date, '%d/%m/%Y %H:%M:%S') AS ts,
           CAST(try_strptime(order_date, '%d/%m/%Y %H:%M:%S') AS DATE) AS day,
           replace(order_id, ' Resto', '') AS order_id,
           TRY_CAST(replace(replace(order_total, '.', ''), ',', '.') AS DECIMAL(18, 2)) AS amount,
           source_file, row_no
    FROM delivery_export_es WHERE order_status IS NULL OR order_status <> 'Cancelado'
), p AS (
    SELECT *, CASE WHEN day IS NOT NULL THEN row_number() OVER (
        PARTITION BY store, day ORDER BY amount DESC NULLS LAST, source_file, row_no) END AS rk
    FROM pos
), f AS (
    SELECT *, CASE WHEN day IS NOT NULL THEN row_number() OVER (
        PARTITION BY store, day ORDER BY amount DESC NULLS LAST, source_file, row_no) END AS rk
    FROM platform
), pairs AS (
    SELECT p.store AS p_store, p.day AS p_day, p.rk AS p_rk, p.employee, p.ts AS p_ts, p.order_id AS p_id,
           p.amount AS p_amount, p.source_file IS NOT NULL AS has_p,
           f.store AS f_store, f.day AS f_day, f.rk AS f_rk, f.status AS f_status, f.ts AS f_ts,
           f.order_id AS f_id, f.amount AS f_amount, f.source_file IS NOT NULL AS has_f
    FROM (SELECT * FROM p WHERE day IS NOT NULL) p
    FULL JOIN (SELECT * FROM f WHERE day IS NOT NULL) f ON p.store = f.store AND p.day = f.day AND p.rk = f.rk
    UNION ALL
    SELECT store, day, rk, employee, ts, order_id, amount, true,
           NULL, NULL, NULL, NULL, NULL, NULL, NULL, false
    FROM p WHERE day IS NULL
    UNION ALL
    SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, false,
           store, day, rk, status, ts, order_id, amount, true
    FROM f WHERE day IS NULL
)
SELECT CASE WHEN has_p THEN p_store ELSE f_store END AS store, CASE WHEN has_p THEN p_day ELSE f_day END AS day,
       CAST(SUM(COALESCE(p_amount, 0) - COALESCE(f_amount, 0)) AS DECIMAL(18, 2)) AS variance, COUNT(*) AS pairs,
       COUNT(*) FILTER (COALESCE(has_p, false) AND COALESCE(has_f, false)) AS two_sided,
       COUNT(*) FILTER (NOT COALESCE(has_f, false)) AS pos_only, COUNT(*) FILTER (NOT COALESCE(has_p, false)) AS platform_only
FROM pairs WHERE CASE WHEN has_p THEN p_day ELSE f_day END IS NOT NULL GROUP BY 1, 2
