SELECT product_key, product_name, total_sales, CAST(sales_rank AS INTEGER) AS sales_rank, cumulative_sales,
       100.0 * cumulative_sales / all_sales AS cumulative_pct,
       sales_rank = 1 OR 100.0 * (cumulative_sales - total_sales) / all_sales < 80 AS in_top_80
FROM (
  SELECT product_key, product_name, total_sales,
         row_number() OVER (ORDER BY total_sales DESC, product_key) AS sales_rank,
         CAST(sum(total_sales) OVER (ORDER BY total_sales DESC, product_key
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_sales,
         sum(total_sales) OVER () AS all_sales
  FROM report_products WHERE product_key IS NOT NULL AND total_sales IS NOT NULL)
