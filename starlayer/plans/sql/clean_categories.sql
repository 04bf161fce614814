SELECT * FROM silver_categories
