SELECT * FROM fact_sales WHERE product_key IS NULL OR customer_key IS NULL
