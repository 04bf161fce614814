-- Silver and gold relations over the six extracts, as DuckDB common table
-- expressions. Every query file in this folder reads these names.
silver_customers AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY cst_id
             ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                      cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn
    FROM (
      SELECT cst_id, cst_key,
             trim(cst_firstname, ' ') AS cst_firstname,
             trim(cst_lastname, ' ') AS cst_lastname,
             CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
                  ELSE 'n/a' END AS cst_marital_status,
             CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
                  ELSE 'n/a' END AS cst_gndr,
             cst_create_date
      FROM crm_cust_info
      WHERE cst_id IS NOT NULL))
  WHERE rn = 1
),
silver_products_staged AS (
  SELECT prd_id, prd_key AS raw_key,
         replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
         substring(prd_key, 7) AS prd_key,
         prd_nm,
         CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'R' THEN 'Road' WHEN 'M' THEN 'Mountain'
              WHEN 'T' THEN 'Touring' WHEN 'S' THEN 'Other' ELSE 'n/a' END AS prd_line,
         CAST(prd_start_dt AS DATE) AS prd_start_dt
  FROM crm_prd_info
),
silver_products AS (
  SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
         CAST(lead(prd_start_dt) OVER (
                PARTITION BY raw_key
                ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, cat_id NULLS FIRST,
                         prd_key NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
                         prd_line NULLS FIRST) - INTERVAL 1 DAY AS DATE) AS prd_end_dt
  FROM silver_products_staged
),
sales_parsed AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
         CASE WHEN sls_ship_dt > 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
         CASE WHEN sls_due_dt > 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
         CAST(sls_sales AS BIGINT) AS raw_sales,
         sls_quantity,
         CAST(sls_price AS BIGINT) AS raw_price,
         CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) AS expected_sales
  FROM crm_sales_details
),
silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
         CASE WHEN raw_sales IS NULL OR raw_sales <= 0 THEN expected_sales
              WHEN expected_sales IS NOT NULL AND expected_sales <> raw_sales THEN expected_sales
              ELSE raw_sales END AS sls_sales,
         sls_quantity,
         CASE WHEN raw_price IS NULL OR raw_price <= 0
              THEN CASE WHEN sls_quantity <> 0 THEN raw_sales // sls_quantity END
              ELSE raw_price END AS sls_price
  FROM sales_parsed
),
silver_sales_as_written AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
         CASE WHEN raw_sales IS NULL OR raw_sales <= 0 THEN expected_sales
              WHEN expected_sales IS NOT NULL AND expected_sales <> raw_sales THEN expected_sales
              ELSE raw_sales END AS sls_sales,
         sls_quantity,
         CASE WHEN raw_price IS NULL OR raw_price <= 0
              THEN CASE WHEN sls_quantity <> 0 THEN raw_sales // sls_quantity END
              ELSE raw_sales END AS sls_price
  FROM sales_parsed
),
silver_locations AS (
  SELECT replace(loc_cid, '-', '') AS loc_cid,
         CASE WHEN trim(loc_country, ' ') IS NULL OR trim(loc_country, ' ') = '' THEN 'n/a'
              WHEN upper(trim(loc_country, ' ')) = 'DE' THEN 'Germany'
              WHEN upper(trim(loc_country, ' ')) IN ('US', 'USA') THEN 'United States'
              ELSE trim(loc_country, ' ') END AS loc_country
  FROM erp_loc_info
),
silver_demographics AS (
  SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN trim(substring(cid, 4), ' ') ELSE cid END AS cid,
         CASE WHEN bdate <= DATE '2025-07-01' THEN bdate END AS bdate,
         CASE WHEN trim(gen, ' ') IS NULL OR trim(gen, ' ') = '' THEN 'n/a'
              WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
              ELSE trim(gen, ' ') END AS gen
  FROM erp_cust_info
),
silver_categories AS (
  SELECT trim(id, ' ') AS id, trim(cat, ' ') AS cat, trim(subcat, ' ') AS subcat,
         trim(maintenance, ' ') AS maintenance
  FROM erp_px_category
),
customer_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.loc_country AS country, c.cst_marital_status AS marital_status,
         CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
         d.bdate AS birthdate, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
  LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.loc_cid, ' '))
),
dim_customers AS (
  SELECT CAST(row_number() OVER (
           ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
                    last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
                    gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST) AS BIGINT) AS customer_key,
         *
  FROM customer_rows
),
product_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
         p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM silver_products p
  LEFT JOIN silver_categories c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
  WHERE p.prd_end_dt IS NULL
),
dim_products AS (
  SELECT CAST(row_number() OVER (
           ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
                    product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
                    subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST,
                    product_line NULLS FIRST) AS BIGINT) AS product_key,
         *
  FROM product_rows
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
         s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
         s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
),
enriched_sales AS (
  SELECT f.*, c.customer_number, c.first_name, c.last_name, c.country, c.gender, c.birthdate,
         p.product_name, p.category, p.subcategory, p.product_line, p.cost
  FROM fact_sales f
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  LEFT JOIN dim_products p ON f.product_key = p.product_key
),
report_customers AS (
  SELECT customer_id, customer_number, full_name, age,
         CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
              WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
              ELSE '50 and above' END AS age_group,
         CASE WHEN total_sales >= 5000 AND lifespan > 12 THEN 'VIP'
              WHEN total_sales <= 5000 AND lifespan > 12 THEN 'Regular'
              ELSE 'New Customer' END AS customer_segment,
         last_order,
         CAST(date_diff('month', last_order, DATE '2025-07-01') AS INTEGER) AS recency,
         total_order, total_sales, total_quantity, total_products, lifespan,
         CASE WHEN total_order = 0 THEN 0 ELSE total_sales // total_order END AS avg_order_value,
         CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END AS avg_monthly_spend
  FROM (
    SELECT c.customer_id, c.customer_number,
           coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS full_name,
           CAST(2025 - year(c.birthdate) AS INTEGER) AS age,
           count(DISTINCT f.order_number) AS total_order,
           CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
           CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
           count(DISTINCT f.product_key) AS total_products,
           max(f.order_date) AS last_order,
           CAST(date_diff('month', min(f.order_date), max(f.order_date)) AS INTEGER) AS lifespan
    FROM fact_sales f
    LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2, 3, 4)
),
report_products AS (
  SELECT product_key, product_name, category, subcategory, last_order,
         CAST(date_diff('month', last_order, DATE '2025-07-01') AS INTEGER) AS recency,
         CASE WHEN total_sales > 50000 THEN 'High-Performers' WHEN total_sales >= 10000 THEN 'Mid_range'
              ELSE 'Low_performers' END AS product_segment,
         lifespan, total_order, unique_customer, total_sales, total_quantity_sold, avg_selling_price,
         CASE WHEN total_order = 0 THEN 0 ELSE total_sales // total_order END AS avg_order_value,
         CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END AS avg_monthly_revenue
  FROM (
    SELECT p.product_key, p.product_name, p.category, p.subcategory, p.cost,
           max(f.order_date) AS last_order,
           CAST(date_diff('month', min(f.order_date), max(f.order_date)) AS INTEGER) AS lifespan,
           count(DISTINCT f.order_number) AS total_order,
           count(DISTINCT f.customer_key) AS unique_customer,
           CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
           CAST(sum(f.quantity) AS BIGINT) AS total_quantity_sold,
           round(avg(CASE WHEN f.quantity <> 0 THEN CAST(f.sales_amount AS DOUBLE) / f.quantity END), 1)
             AS avg_selling_price
    FROM fact_sales f
    LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5)
)
