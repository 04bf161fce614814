WITH versions AS (
  SELECT number, version_id, version_cost, valid_from,
         lead(valid_from) OVER (PARTITION BY number ORDER BY valid_from) AS valid_until
  FROM (
    SELECT upper(rtrim(substring(prd_key, 7), ' ')) AS number, prd_id AS version_id, prd_cost AS version_cost,
           CAST(prd_start_dt AS DATE) AS valid_from,
           row_number() OVER (PARTITION BY upper(rtrim(substring(prd_key, 7), ' ')), CAST(prd_start_dt AS DATE)
                              ORDER BY prd_id DESC NULLS LAST, prd_cost DESC NULLS LAST) AS rn
    FROM crm_prd_info
    WHERE prd_start_dt IS NOT NULL AND prd_key IS NOT NULL)
  WHERE rn = 1
), costed AS (
  SELECT CAST(year(s.sls_order_dt) AS INTEGER) AS order_year, s.sls_sales, s.sls_quantity,
         v.valid_from IS NOT NULL AS found,
         v.version_cost IS NOT NULL AS matched, v.version_cost
  FROM silver_sales s
  LEFT JOIN versions v
    ON upper(rtrim(s.sls_prd_key, ' ')) = v.number AND v.valid_from <= s.sls_order_dt
   AND (v.valid_until IS NULL OR s.sls_order_dt < v.valid_until)
  WHERE s.sls_order_dt IS NOT NULL
)
SELECT order_year, total_sales, matched_lines, unmatched_lines, unknown_cost_lines, cost_of_goods,
       matched_sales - cost_of_goods AS gross_margin,
       CASE WHEN matched_sales <> 0 THEN 100.0 * (matched_sales - cost_of_goods) / matched_sales END AS margin_pct
FROM (
  SELECT order_year, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
         count(*) FILTER (WHERE matched) AS matched_lines,
         count(*) FILTER (WHERE NOT found) AS unmatched_lines,
         count(*) FILTER (WHERE found AND NOT matched) AS unknown_cost_lines,
         CAST(sum(CASE WHEN matched THEN CAST(sls_quantity AS BIGINT) * version_cost END) AS BIGINT) AS cost_of_goods,
         CAST(sum(CASE WHEN matched THEN sls_sales END) AS BIGINT) AS matched_sales
  FROM costed GROUP BY 1)
