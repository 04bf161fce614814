SELECT cst_id, count(*) AS duplicate_count FROM silver_customers
GROUP BY 1 HAVING count(*) > 1 OR cst_id IS NULL
