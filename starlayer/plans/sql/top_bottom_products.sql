SELECT list, CAST(rank AS INTEGER) AS rank, product_key, product_name, total_sales
FROM (
  SELECT 'top' AS list, row_number() OVER (ORDER BY total_sales DESC, product_key) AS rank,
         product_key, product_name, total_sales
  FROM report_products WHERE product_key IS NOT NULL AND total_sales IS NOT NULL
  UNION ALL
  SELECT 'bottom' AS list, row_number() OVER (ORDER BY total_sales ASC, product_key) AS rank,
         product_key, product_name, total_sales
  FROM report_products WHERE product_key IS NOT NULL AND total_sales IS NOT NULL)
WHERE rank <= 5
