SELECT product_key, product_name, total_sales, overall_sales,
       CASE WHEN overall_sales <> 0 THEN 100.0 * total_sales / overall_sales END AS share_pct
FROM (
  SELECT product_key, product_name, total_sales, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales
  FROM report_products WHERE product_key IS NOT NULL)
