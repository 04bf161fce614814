SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value
FROM silver_customers WHERE cst_key <> trim(cst_key, ' ')
UNION ALL
SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM silver_products WHERE prd_nm <> trim(prd_nm, ' ')
UNION ALL
SELECT 'erp_px_category', 'cat', cat FROM silver_categories WHERE cat <> trim(cat, ' ')
UNION ALL
SELECT 'erp_px_category', 'subcat', subcat FROM silver_categories WHERE subcat <> trim(subcat, ' ')
UNION ALL
SELECT 'erp_px_category', 'maintenance', maintenance FROM silver_categories
WHERE maintenance <> trim(maintenance, ' ')
