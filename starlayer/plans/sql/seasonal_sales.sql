SELECT order_month, total_sales, total_quantity,
       CASE WHEN hundredths IS NOT NULL THEN
         regexp_replace(regexp_replace(printf('%.2f', hundredths / 100.0), '0+$', ''), '\.$', '') || '%'
       END AS percentage
FROM (
  SELECT order_month, total_sales, total_quantity,
         CASE WHEN overall <> 0 THEN
           CAST(sign(total_sales) * sign(overall)
                * ((abs(CAST(total_sales AS HUGEINT)) * 20000 + abs(overall)) // (2 * abs(CAST(overall AS HUGEINT))))
                AS BIGINT) END AS hundredths
  FROM (
    SELECT order_month, total_sales, total_quantity, sum(total_sales) OVER () AS overall
    FROM (
      SELECT CAST(month(order_date) AS INTEGER) AS order_month,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
      FROM fact_sales WHERE order_date IS NOT NULL
      GROUP BY 1)))
