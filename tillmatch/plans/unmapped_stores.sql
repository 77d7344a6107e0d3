-- Platform restaurant names the directory cannot map, beside the directory's known names.
SELECT DISTINCT 'unmapped' AS kind, o.restaurant_name AS name
FROM delivery_orders o
WHERE NOT EXISTS (
    SELECT 1 FROM store_directory d WHERE d.store_name = o.restaurant_name AND d.store_code IS NOT NULL
)
UNION ALL
SELECT DISTINCT 'known', store_name FROM store_directory
