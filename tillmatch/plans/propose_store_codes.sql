-- The store code that most tickets speak for, per platform restaurant name.
WITH tickets AS (
    SELECT DISTINCT regexp_replace(store, '\.0$', '') AS store, source_file, row_no,
           CASE WHEN regexp_matches(comments, '^[^;\n\r]*;') THEN regexp_extract(comments, '^([^;\n\r]*);', 1) END AS order_ref
    FROM pos_tickets WHERE order_type = 'H' AND order_status = 'Completed'
), orders AS (
    SELECT CAST(order_id AS VARCHAR) AS id, restaurant_name FROM delivery_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, source_file DESC, row_no DESC) = 1
), votes AS (
    SELECT o.restaurant_name, t.store, COUNT(*) AS n, SUM(COUNT(*)) OVER (PARTITION BY o.restaurant_name) AS all_n,
           row_number() OVER (PARTITION BY o.restaurant_name ORDER BY COUNT(*) DESC, t.store) AS place
    FROM orders o JOIN tickets t ON t.order_ref = o.id GROUP BY 1, 2
), listed AS (
    SELECT store_name, string_agg(code, ',' ORDER BY code) AS codes, list(code) AS code_list
    FROM (SELECT DISTINCT store_name, regexp_replace(store_code, '\.0$', '') AS code FROM store_directory WHERE store_code IS NOT NULL)
    GROUP BY 1
)
SELECT r.restaurant_name, v.store AS proposed_code, COALESCE(v.n, 0) AS tickets, CAST(COALESCE(v.all_n, 0) AS BIGINT) AS all_tickets,
       COALESCE(l.codes, '') AS listed_codes,
       CASE WHEN v.store IS NULL THEN 'no_tickets' WHEN l.codes IS NULL THEN 'new'
            WHEN list_contains(l.code_list, v.store) THEN 'confirmed' ELSE 'conflict' END AS verdict
FROM (SELECT DISTINCT restaurant_name FROM orders WHERE restaurant_name IS NOT NULL) r
LEFT JOIN votes v ON v.restaurant_name = r.restaurant_name AND v.place = 1
LEFT JOIN listed l ON l.store_name = r.restaurant_name
