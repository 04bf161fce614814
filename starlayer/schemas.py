"""Declared schemas of the six source extracts (the bronze layer).

Every column is nullable and carries no constraint: integrity is checked
afterwards by the quality checks. Columns bind by position when a CSV
extract is read, so the order here is the order of the files.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Bronze column names and types, in extract column order.
BRONZE_DDL = {
    "crm_cust_info": (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"),
    "crm_prd_info": (
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"),
    "erp_cust_info": "cid STRING, bdate DATE, gen STRING",
    "erp_loc_info": "loc_cid STRING, loc_country STRING",
    "erp_px_category": "id STRING, cat STRING, subcat STRING, maintenance STRING",
}

# Load order of the bronze job: CRM extracts first, then ERP.
EXTRACTS = ("crm_cust_info", "crm_prd_info", "crm_sales_details",
            "erp_cust_info", "erp_loc_info", "erp_px_category")


def bronze_schema(table: str) -> StructType:
    """The declared StructType of one extract."""
    return StructType.fromDDL(BRONZE_DDL[table])
