WITH lines AS (
  SELECT year(sls_order_dt) AS y, raw_sales,
         CASE WHEN raw_sales <= 0 THEN expected_sales
              WHEN expected_sales <> raw_sales THEN expected_sales
              ELSE coalesce(raw_sales, expected_sales) END AS sales
  FROM sales_parsed),
silver AS (
  SELECT y, count(*) AS raw_lines, coalesce(sum(raw_sales), 0) AS raw_sales,
         count(*) FILTER (sales IS DISTINCT FROM raw_sales) AS repaired_lines, coalesce(sum(sales), 0) AS silver_sales
  FROM lines GROUP BY 1),
gold AS (SELECT year(order_date) AS y, count(*) AS gold_lines, coalesce(sum(sales_amount), 0) AS gold_sales FROM fact_sales GROUP BY 1)
SELECT CAST(silver.y AS INTEGER) AS order_year, raw_lines, raw_sales, repaired_lines, silver_sales, silver_sales - raw_sales AS repair_change,
       gold_lines, gold_sales, gold_sales - silver_sales AS match_change
FROM silver JOIN gold ON silver.y IS NOT DISTINCT FROM gold.y
