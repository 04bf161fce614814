SELECT category, total_sales, overall_sales,
       CASE WHEN hundredths IS NOT NULL THEN
         regexp_replace(regexp_replace(printf('%.2f', hundredths / 100.0), '0+$', ''), '\.$', '') || '%'
       END AS percentage
FROM (
  SELECT category, total_sales, overall_sales,
         CASE WHEN overall_sales <> 0 THEN
           CAST(sign(total_sales) * sign(overall_sales)
                * ((abs(CAST(total_sales AS HUGEINT)) * 20000 + abs(overall_sales)) // (2 * abs(CAST(overall_sales AS HUGEINT))))
                AS BIGINT) END AS hundredths
  FROM (
    SELECT category, total_sales, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales
    FROM (
      SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      GROUP BY 1)))
