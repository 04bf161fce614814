SELECT * FROM report_customers
