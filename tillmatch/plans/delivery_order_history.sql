-- Versions of each platform order and the time between which each was valid.
WITH seen AS (
    SELECT * FROM delivery_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, exported_at ORDER BY source_file DESC, row_no DESC) = 1
), states AS (
    SELECT order_id, exported_at, restaurant_name, received_at, order_status, subtotal, cancellation_reason, cancellation_owner, payment_method,
           row_number() OVER o AS nth,
           lag(restaurant_name) OVER o AS name_0, lag(received_at) OVER o AS received_0, lag(order_status) OVER o AS status_0,
           lag(subtotal) OVER o AS subtotal_0, lag(cancellation_reason) OVER o AS reason_0, lag(cancellation_owner) OVER o AS owner_0,
           lag(payment_method) OVER o AS method_0
    FROM seen WINDOW o AS (PARTITION BY order_id ORDER BY exported_at)
), starts AS (
    SELECT * FROM states
    WHERE nth = 1 OR restaurant_name IS DISTINCT FROM name_0 OR received_at IS DISTINCT FROM received_0
       OR order_status IS DISTINCT FROM status_0 OR subtotal IS DISTINCT FROM subtotal_0 OR cancellation_reason IS DISTINCT FROM reason_0
       OR cancellation_owner IS DISTINCT FROM owner_0 OR payment_method IS DISTINCT FROM method_0
)
SELECT order_id, row_number() OVER o AS version, exported_at AS valid_from, lead(exported_at) OVER o AS valid_to,
       restaurant_name, received_at, order_status, subtotal, cancellation_reason, cancellation_owner, payment_method
FROM starts WINDOW o AS (PARTITION BY order_id ORDER BY exported_at)
