-- The n-th platform payment by time beside the n-th active platform order by
-- time of each store-day, with the minutes between them.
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
        PARTITION BY store, day ORDER BY ts, source_file, row_no) END AS rk
    FROM pos
), f AS (
    SELECT *, CASE WHEN day IS NOT NULL THEN row_number() OVER (
        PARTITION BY store, day ORDER BY ts, source_file, row_no) END AS rk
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
), detail AS (
    SELECT CASE WHEN has_p THEN p_store ELSE f_store END AS store,
           CASE WHEN has_p THEN p_day ELSE f_day END AS day,
           CAST(CASE WHEN has_p THEN p_rk ELSE f_rk END AS BIGINT) AS rank,
           CAST(p_rk AS BIGINT) AS pos_rank,
           CASE WHEN p_day IS NOT NULL THEN p_store || '-' || strftime(p_day, '%Y-%m-%d') || '-' || p_rk END AS pos_key,
           p_store AS pos_store, employee, p_ts AS pos_ts, p_day AS pos_day,
           strftime(p_ts, '%H:%M:%S') AS pos_time, p_id AS pos_order_id,
           COALESCE(p_amount, 0) AS pos_amount,
           CAST(f_rk AS BIGINT) AS platform_rank,
           CASE WHEN f_day IS NOT NULL THEN f_store || '-' || strftime(f_day, '%Y-%m-%d') || '-' || f_rk END AS platform_key,
           f_store AS platform_store, f_status AS platform_status, f_ts AS platform_ts, f_day AS platform_day,
           strftime(f_ts, '%H:%M:%S') AS platform_time, f_id AS platform_order_id,
           COALESCE(f_amount, 0) AS platform_amount
    FROM pairs
), labelled AS (
    SELECT *, CAST(pos_amount - platform_amount AS DECIMAL(18, 2)) AS variance FROM detail
)
SELECT store, day, rank,
       CASE WHEN pos_ts IS NULL OR platform_ts IS NULL THEN 0
            ELSE CAST(trunc(epoch(pos_ts - platform_ts) / 60) AS BIGINT) END AS minutes_lag,
       pos_rank, pos_key, pos_store, employee, pos_ts, pos_day, pos_time,
       pos_order_id, CAST(pos_amount AS DECIMAL(18, 2)) AS pos_amount, platform_rank, platform_key,
       platform_store, platform_status, platform_ts, platform_day, platform_time, platform_order_id,
       CAST(platform_amount AS DECIMAL(18, 2)) AS platform_amount, variance,
       CASE WHEN variance < -0.20 THEN 'SOBRANTE' WHEN variance > 1.00 THEN 'FALTANTE' ELSE 'NA' END AS label
FROM labelled
