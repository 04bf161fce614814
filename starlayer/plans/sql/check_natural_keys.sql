SELECT 'dim_customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS duplicate_count
FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_number, count(*) FROM dim_products
WHERE product_number IS NOT NULL GROUP BY 2 HAVING count(*) > 1
