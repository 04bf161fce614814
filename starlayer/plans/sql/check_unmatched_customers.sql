SELECT cst_id, cst_key, missing_demographics, missing_location FROM (
  SELECT c.cst_id, c.cst_key,
         NOT EXISTS (SELECT 1 FROM silver_demographics d
                     WHERE upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS missing_demographics,
         NOT EXISTS (SELECT 1 FROM silver_locations l
                     WHERE upper(rtrim(l.loc_cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS missing_location
  FROM silver_customers c)
WHERE missing_demographics OR missing_location
