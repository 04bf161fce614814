SELECT c.gender, c.marital_status, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT f.customer_key) AS total_customers, count(DISTINCT f.order_number) AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
