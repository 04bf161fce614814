SELECT category, order_year, total_sales, py_sales, total_sales - py_sales AS diff_py,
       CASE WHEN py_sales <> 0 THEN 100.0 * (total_sales - py_sales) / py_sales END AS growth_pct,
       CASE WHEN total_sales - py_sales > 0 THEN 'Increase'
            WHEN total_sales - py_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS py_label
FROM (
  SELECT category, order_year, total_sales,
         lag(total_sales) OVER (PARTITION BY category ORDER BY order_year) AS py_sales
  FROM (
    SELECT category, CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_sales
    FROM enriched_sales WHERE order_date IS NOT NULL
    GROUP BY 1, 2))
