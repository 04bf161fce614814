SELECT * FROM silver_sales
