SELECT order_year, order_month, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY order_year ORDER BY order_month) AS BIGINT) AS running_total_sales,
       CAST(sum(avg_price) OVER (PARTITION BY order_year ORDER BY order_month)
            // count(avg_price) OVER (PARTITION BY order_year ORDER BY order_month) AS BIGINT) AS running_avg_price
FROM (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         CASE WHEN count(price) > 0 THEN CAST(sum(price) AS BIGINT) // count(price) END AS avg_price
  FROM fact_sales
  WHERE order_date IS NOT NULL
  GROUP BY 1, 2)
