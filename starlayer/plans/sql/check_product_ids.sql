SELECT prd_id, count(*) AS duplicate_count FROM silver_products
GROUP BY 1 HAVING count(*) > 1 OR prd_id IS NULL
