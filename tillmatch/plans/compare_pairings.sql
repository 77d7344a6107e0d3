-- Both pairings of the ledger flow stacked, to see where they disagree.
WITH by_amount AS (
    WITH platform AS (
        SELECT regexp_replace(d.store_code, '\.0$', '') AS store, o.restaurant_name AS store_name,
               o.order_id AS num, CAST(o.order_id AS VARCHAR) AS order_id, o.received_at AS ts,
               CAST(o.received_at AS DATE) AS day, CAST(o.subtotal AS DECIMAL(18, 2)) AS amount,
               o.source_file, o.row_no
        FROM delivery_orders o JOIN store_directory d ON o.restaurant_name = d.store_name
        WHERE d.store_code IS NOT NULL AND (o.order_status IS NULL OR o.order_status <> 'Cancelled')
    ), pos AS (
        SELECT regexp_replace(store, '\.0$', '') AS store, order_number AS num,
               CAST(order_number AS VARCHAR) AS order_id, order_ts AS ts, CAST(order_ts AS DATE) AS day,
               order_type, order_status AS status, customer_name AS customer, phone,
               CAST(final_price AS DECIMAL(18, 2)) AS amount, comments,
               CASE WHEN strpos(split_part(comments, chr(10), 1), ';') > 0
                    THEN split_part(split_part(comments, chr(10), 1), ';', 1) END AS order_ref,
               source_file, row_no
        FROM pos_tickets WHERE order_type = 'H' AND order_status = 'Completed'
    ), cancelled AS (
        SELECT DISTINCT CAST(o.order_id AS VARCHAR) AS order_id
        FROM delivery_orders o JOIN store_directory d ON o.restaurant_name = d.store_name
        WHERE d.store_code IS NOT NULL AND o.cancellation_reason IS NOT NULL
    ), p AS (
        SELECT *, CASE WHEN day IS NULL THEN 0 ELSE row_number() OVER (PARTITION BY store, day ORDER BY amount DESC NULLS LAST, source_file, row_no) END AS rk
        FROM pos
    ), f AS (
        SELECT *, CASE WHEN day IS NULL THEN 0 ELSE row_number() OVER (PARTITION BY store, day ORDER BY amount DESC NULLS LAST, source_file, row_no) END AS rk
        FROM platform
    ), pairs AS (
        SELECT p.store AS p_store, p.day AS p_day, p.rk AS p_rk, p.ts AS p_ts, p.order_type, p.status AS p_status,
               p.order_id AS p_id, p.customer, p.phone, p.amount AS p_amount, p.comments, p.order_ref,
               f.store AS f_store, f.store_name, f.ts AS f_ts, f.day AS f_day, f.order_id AS f_id,
               f.amount AS f_amount, f.rk AS f_rk
        FROM (SELECT * FROM p WHERE day IS NOT NULL) p
        FULL JOIN (SELECT * FROM f WHERE day IS NOT NULL) f ON p.store = f.store AND p.day = f.day AND p.rk = f.rk
        UNION ALL
        SELECT store, day, rk, ts, order_type, status, order_id, customer, phone, amount, comments, order_ref,
               NULL, NULL, NULL, NULL, NULL, NULL, NULL
        FROM p WHERE day IS NULL
        UNION ALL
        SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
               store, store_name, ts, day, order_id, amount, rk
        FROM f WHERE day IS NULL
    ), v AS (
        SELECT *, CAST(COALESCE(p_amount, 0) - COALESCE(f_amount, 0) AS DECIMAL(18, 2)) AS variance FROM pairs
    )
    SELECT COALESCE(p_store, f_store) AS store,
           CASE WHEN p_store IS NOT NULL THEN p_day ELSE f_day END AS day,
           CAST(CASE WHEN p_store IS NOT NULL THEN p_rk ELSE f_rk END AS BIGINT) AS rank,
           CASE WHEN p_ts IS NOT NULL AND f_ts IS NOT NULL THEN CAST(trunc(variance) AS BIGINT) ELSE 0 END AS whole_unit_gap,
           order_ref,
           COALESCE(order_ref = f_id, false) AS ref_matches,
           COALESCE(f_id IN (SELECT order_id FROM cancelled), false) AS is_cancelled,
           p_store AS pos_store, p_ts AS pos_ts, p_day AS pos_day, strftime(p_ts, '%H:%M:%S') AS pos_time,
           order_type, p_status AS pos_status, p_id AS pos_order_id, customer, phone, p_amount AS pos_amount,
           comments, CAST(p_rk AS BIGINT) AS pos_rank,
           CASE WHEN p_day IS NOT NULL THEN p_store || '-' || strftime(p_day, '%Y-%m-%d') || '-' || p_rk END AS pos_key,
           f_store AS platform_store, store_name, f_ts AS platform_ts, f_day AS platform_day,
           strftime(f_ts, '%H:%M:%S') AS platform_time, f_id AS platform_order_id, f_amount AS platform_amount,
           CAST(f_rk AS BIGINT) AS platform_rank,
           CASE WHEN f_day IS NOT NULL THEN f_store || '-' || strftime(f_day, '%Y-%m-%d') || '-' || f_rk END AS platform_key,
           variance
    FROM v
), by_sequence AS (
    WITH platform AS (
        SELECT regexp_replace(d.store_code, '\.0$', '') AS store, o.restaurant_name AS store_name,
               o.order_id AS num, CAST(o.order_id AS VARCHAR) AS order_id, o.received_at AS ts,
               CAST(o.received_at AS DATE) AS day, CAST(o.subtotal AS DECIMAL(18, 2)) AS amount,
               o.source_file, o.row_no
        FROM delivery_orders o JOIN store_directory d ON o.restaurant_name = d.store_name
        WHERE d.store_code IS NOT NULL AND (o.order_status IS NULL OR o.order_status <> 'Cancelled')
    ), pos AS (
        SELECT regexp_replace(store, '\.0$', '') AS store, order_number AS num,
               CAST(order_number AS VARCHAR) AS order_id, order_ts AS ts, CAST(order_ts AS DATE) AS day,
               order_type, order_status AS status, customer_name AS customer, phone,
               CAST(final_price AS DECIMAL(18, 2)) AS amount, comments,
               CASE WHEN strpos(split_part(comments, chr(10), 1), ';') > 0
                    THEN split_part(split_part(comments, chr(10), 1), ';', 1) END AS order_ref,
               source_file, row_no
        FROM pos_tickets WHERE order_type = 'H' AND order_status = 'Completed'
    ), cancelled AS (
        SELECT DISTINCT CAST(o.order_id AS VARCHAR) AS order_id
        FROM delivery_orders o JOIN store_directory d ON o.restaurant_name = d.store_name
        WHERE d.store_code IS NOT NULL AND o.cancellation_reason IS NOT NULL
    ), p AS (
        SELECT *, CASE WHEN day IS NULL THEN 0 ELSE row_number() OVER (PARTITION BY store, day ORDER BY num ASC NULLS LAST, ts ASC NULLS LAST, source_file, row_no) END AS rk
        FROM pos
    ), f AS (
        SELECT *, CASE WHEN day IS NULL THEN 0 ELSE row_number() OVER (PARTITION BY store, day ORDER BY num ASC NULLS LAST, ts ASC NULLS LAST, source_file, row_no) END AS rk
        FROM platform
    ), pairs AS (
        SELECT p.store AS p_store, p.day AS p_day, p.rk AS p_rk, p.ts AS p_ts, p.order_type, p.status AS p_status,
               p.order_id AS p_id, p.customer, p.phone, p.amount AS p_amount, p.comments, p.order_ref,
               f.store AS f_store, f.store_name, f.ts AS f_ts, f.day AS f_day, f.order_id AS f_id,
               f.amount AS f_amount, f.rk AS f_rk
        FROM (SELECT * FROM p WHERE day IS NOT NULL) p
        FULL JOIN (SELECT * FROM f WHERE day IS NOT NULL) f ON p.store = f.store AND p.day = f.day AND p.rk = f.rk
        UNION ALL
        SELECT store, day, rk, ts, order_type, status, order_id, customer, phone, amount, comments, order_ref,
               NULL, NULL, NULL, NULL, NULL, NULL, NULL
        FROM p WHERE day IS NULL
        UNION ALL
        SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
               store, store_name, ts, day, order_id, amount, rk
        FROM f WHERE day IS NULL
    ), v AS (
        SELECT *, CAST(COALESCE(p_amount, 0) - COALESCE(f_amount, 0) AS DECIMAL(18, 2)) AS variance FROM pairs
    )
    SELECT COALESCE(p_store, f_store) AS store,
           CASE WHEN p_store IS NOT NULL THEN p_day ELSE f_day END AS day,
           CAST(CASE WHEN p_store IS NOT NULL THEN p_rk ELSE f_rk END AS BIGINT) AS rank,
           CASE WHEN p_ts IS NOT NULL AND f_ts IS NOT NULL THEN CAST(trunc((epoch(p_ts) - epoch(f_ts)) / 60) AS BIGINT) ELSE 0 END AS minutes_lag,
           order_ref,
           COALESCE(order_ref = f_id, false) AS ref_matches,
           COALESCE(f_id IN (SELECT order_id FROM cancelled), false) AS is_cancelled,
           p_store AS pos_store, p_ts AS pos_ts, p_day AS pos_day, strftime(p_ts, '%H:%M:%S') AS pos_time,
           order_type, p_status AS pos_status, p_id AS pos_order_id, customer, phone, p_amount AS pos_amount,
           comments, CAST(p_rk AS BIGINT) AS pos_rank,
           CASE WHEN p_day IS NOT NULL THEN p_store || '-' || strftime(p_day, '%Y-%m-%d') || '-' || p_rk END AS pos_key,
           f_store AS platform_store, store_name, f_ts AS platform_ts, f_day AS platform_day,
           strftime(f_ts, '%H:%M:%S') AS platform_time, f_id AS platform_order_id, f_amount AS platform_amount,
           CAST(f_rk AS BIGINT) AS platform_rank,
           CASE WHEN f_day IS NOT NULL THEN f_store || '-' || strftime(f_day, '%Y-%m-%d') || '-' || f_rk END AS platform_key,
           variance
    FROM v
)
SELECT 'amount' AS strategy, store, day, rank, pos_order_id, platform_order_id, pos_amount,
       platform_amount, variance, whole_unit_gap AS gap
FROM by_amount
UNION ALL
SELECT 'sequence', store, day, rank, pos_order_id, platform_order_id, pos_amount,
       platform_amount, variance, minutes_lag
FROM by_sequence
