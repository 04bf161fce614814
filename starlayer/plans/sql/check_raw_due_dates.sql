SELECT CASE WHEN sls_due_dt = 0 THEN NULL ELSE sls_due_dt END AS sls_due_dt
FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8
   OR sls_due_dt > 20500101 OR sls_due_dt < 19000101
