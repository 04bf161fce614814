WITH months AS (
  SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         sum(sales_amount) AS month_sales
  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
  GROUP BY 1, 2
), firsts AS (
  SELECT customer_key, min(order_month) AS first_month FROM months GROUP BY 1
)
SELECT order_month,
       count(*) FILTER (WHERE order_month = first_month) AS new_customers,
       count(*) FILTER (WHERE order_month > first_month) AS returning_customers,
       CAST(sum(month_sales) FILTER (WHERE order_month = first_month) AS BIGINT) AS new_sales,
       CAST(sum(month_sales) FILTER (WHERE order_month > first_month) AS BIGINT) AS returning_sales
FROM months JOIN firsts USING (customer_key)
GROUP BY 1
