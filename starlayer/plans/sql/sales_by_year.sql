SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(customer_key) AS total_customer,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY 1
