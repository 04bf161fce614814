SELECT * FROM silver_sales_as_written
