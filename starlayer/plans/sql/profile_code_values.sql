SELECT DISTINCT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value
FROM silver_customers
UNION ALL SELECT DISTINCT 'crm_prd_info', 'prd_line', prd_line FROM silver_products
UNION ALL SELECT DISTINCT 'erp_cust_info', 'gen', gen FROM silver_demographics
UNION ALL SELECT DISTINCT 'erp_loc_info', 'loc_country', loc_country FROM silver_locations
UNION ALL SELECT DISTINCT 'erp_px_category', 'maintenance', maintenance FROM silver_categories
