SELECT * FROM enriched_sales
