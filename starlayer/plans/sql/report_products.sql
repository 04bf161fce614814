SELECT * FROM report_products
