SELECT age_group, count(customer_number) AS total_customer
FROM report_customers
GROUP BY 1
