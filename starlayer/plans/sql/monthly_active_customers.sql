SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(DISTINCT customer_key) AS active_customers, count(DISTINCT order_number) AS total_orders,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1, 2
