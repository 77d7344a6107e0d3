-- Directory names listed more than once.
SELECT store_name, COUNT(*) AS codes,
       COUNT(DISTINCT regexp_replace(store_code, '\.0$', '')) AS distinct_codes
FROM store_directory GROUP BY store_name HAVING COUNT(*) > 1
