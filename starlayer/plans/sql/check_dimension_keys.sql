SELECT 'dim_customers' AS table_name, customer_key AS key_value, count(*) AS duplicate_count
FROM dim_customers GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_key, count(*) FROM dim_products GROUP BY 2 HAVING count(*) > 1
