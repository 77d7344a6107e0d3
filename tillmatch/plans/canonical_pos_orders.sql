-- POS tickets in the canonical order layout, with the platform id named in the comment.
SELECT
    regexp_replace(store, '\.0$', '') AS store,
    CAST(order_number AS VARCHAR) AS order_id,
    order_ts AS ts,
    CAST(order_ts AS DATE) AS day,
    strftime(order_ts, '%H:%M:%S') AS time,
    order_type,
    order_status AS status,
    customer_name AS customer,
    phone,
    CAST(final_price AS DECIMAL(18, 2)) AS amount,
    comments,
    CASE WHEN strpos(split_part(comments, chr(10), 1), ';') > 0
         THEN split_part(split_part(comments, chr(10), 1), ';', 1) END AS order_ref,
    source_file,
    row_no
FROM pos_tickets
