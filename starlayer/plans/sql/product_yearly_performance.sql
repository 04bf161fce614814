SELECT order_year, product_name, total_sales, avg_sales,
       total_sales - avg_sales AS diff_avg,
       CASE WHEN total_sales - avg_sales > 0 THEN 'Above Avg'
            WHEN total_sales - avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_label,
       py_sales,
       total_sales - py_sales AS diff_py,
       CASE WHEN total_sales - py_sales > 0 THEN 'Increase'
            WHEN total_sales - py_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS py_label
FROM (
  SELECT order_year, product_name, total_sales,
         CAST(sum(total_sales) OVER (PARTITION BY product_name)
              // count(total_sales) OVER (PARTITION BY product_name) AS BIGINT) AS avg_sales,
         lag(total_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS py_sales
  FROM (
    SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
           CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2))
