SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_line,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS total_orders
FROM enriched_sales WHERE order_date IS NOT NULL
GROUP BY 1, 2
