"""Data-quality checks on the silver and gold tables.

Each check is a scan that returns the violating rows (empty means pass),
so whoever fixes the data sees exactly which values are wrong.
``quality_checks`` lists them all with the table each inspects; the
pipeline runs them together, writes each check's rows and a
one-row-per-check summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions.dates import as_date
from starlayer.functions.text import match_key
from starlayer.operators.checks import distinct_values, key_violations, repeated_values, untrimmed_values
from starlayer.operators.joins import left_join_on
from starlayer.plans.star import Star, current_products
from starlayer.session import fresh_dir

# Oldest plausible birthdate.
EARLIEST_BIRTHDATE = dt.date(1924, 1, 1)
# Valid range of raw integer dates (inclusive).
RAW_DATE_RANGE = (19000101, 20500101)


def check_customer_ids(customers: DataFrame) -> DataFrame:
    """Customer ids that are NULL or repeated in silver customers."""
    return key_violations(customers, "cst_id")


def check_product_ids(products: DataFrame) -> DataFrame:
    """Version ids that are NULL or repeated in silver products."""
    return key_violations(products, "prd_id")


def check_untrimmed_text(customers: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Customer keys, product names and category text with outer spaces."""
    return (untrimmed_values(customers, "crm_cust_info", ["cst_key"])
            .unionByName(untrimmed_values(products, "crm_prd_info", ["prd_nm"]))
            .unionByName(untrimmed_values(categories, "erp_px_category",
                                          ["cat", "subcat", "maintenance"])))


def check_product_cost(products: DataFrame) -> DataFrame:
    """Products with a missing or negative cost."""
    return (products.filter(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0))
            .select("prd_id", "prd_key", "prd_cost"))


def check_product_dates(products: DataFrame) -> DataFrame:
    """Product versions that end before they start."""
    return (products.filter(F.col("prd_end_dt") < F.col("prd_start_dt"))
            .select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt"))


def sales_dates_disordered():
    """Condition: the line is ordered after it ships or after it falls due."""
    order = F.col("sls_order_dt")
    return (order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt"))


def check_sales_dates(sales: DataFrame) -> DataFrame:
    """Sales lines ordered after they ship or after they fall due."""
    return sales.filter(sales_dates_disordered())


def raw_due_date_invalid(due: str = "sls_due_dt"):
    """Condition for an invalid raw integer date: not positive, not 8 digits,
    or outside the valid range. NULL passes."""
    c = F.col(due)
    lo, hi = RAW_DATE_RANGE
    return (c <= 0) | (F.length(c.cast("string")) != 8) | (c > hi) | (c < lo)


def check_raw_due_dates(raw_sales: DataFrame) -> DataFrame:
    """Invalid raw due dates in the bronze extract, 0 shown as NULL."""
    return (raw_sales.filter(raw_due_date_invalid("sls_due_dt"))
            .select(F.nullif(F.col("sls_due_dt"), F.lit(0)).alias("sls_due_dt")))


def sales_equation_broken():
    """Condition: amount is not quantity times price, or a value is missing or not positive."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    missing = s.isNull() | q.isNull() | p.isNull()
    return missing | (s != q.cast("long") * p) | (s <= 0) | (q <= 0) | (p <= 0)


def check_sales_equation(sales: DataFrame) -> DataFrame:
    """Distinct (amount, quantity, price) combinations that break the equation."""
    return sales.filter(sales_equation_broken()).select("sls_sales", "sls_quantity", "sls_price").distinct()


def suspect_sales(sales: DataFrame) -> DataFrame:
    """The lines that break a rule on dates or amounts, written once for the checks of those rules."""
    path = fresh_dir(sales.sparkSession, "suspect-sales")
    sales.filter(sales_dates_disordered() | sales_equation_broken()).write.parquet(path)
    return sales.sparkSession.read.schema(sales.schema).parquet(path)


def check_birthdates(demographics: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Distinct birthdates before the earliest plausible one or after ``as_of``."""
    b = F.col("bdate")
    return (demographics.filter(b.isNotNull() & ((b < F.lit(EARLIEST_BIRTHDATE)) | (b > F.lit(as_date(as_of)))))
            .select("bdate").distinct())


def check_dimension_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Surrogate keys that occur more than once in either dimension."""
    return (repeated_values(customers, "customer_key", "dim_customers")
            .unionByName(repeated_values(products, "product_key", "dim_products")))


def check_natural_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Natural keys found in more than one dimension row; they multiply fact lines."""
    return (repeated_values(customers, "customer_id", "dim_customers", as_text=True)
            .unionByName(repeated_values(products, "product_number", "dim_products", as_text=True)))


def check_orphan_sales(fact: DataFrame) -> DataFrame:
    """Fact lines missing their product or their customer."""
    return fact.filter(F.col("product_key").isNull() | F.col("customer_key").isNull())


def check_duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Raw lines repeated with identical values in every column (NULL equals NULL).

    Nearly all lines differ, so only a hash of each is grouped and shuffled at
    first. Lines whose hash repeats are then compared in full.
    """
    cols = raw_sales.columns
    hashed = raw_sales.withColumn("_line", F.xxhash64(*cols))
    # Written first, so that the join knows how few they are.
    path = fresh_dir(raw_sales.sparkSession, "repeated-lines")
    hashed.groupBy("_line").agg(F.count(F.lit(1)).alias("_n")).filter("_n >= 2").select("_line").write.parquet(path)
    repeated = raw_sales.sparkSession.read.schema("_line long").parquet(path)
    return (hashed.join(repeated, "_line", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def _has_match(left: DataFrame, right: DataFrame, left_key: str, right_key: str, flag: str) -> DataFrame:
    keys = right.select(match_key(right_key).alias("_mk")).filter(F.col("_mk").isNotNull()).distinct()
    marked = keys.withColumn(flag, F.lit(False))
    joined = left_join_on(left, marked, match_key(left_key), F.col("_mk")).drop("_mk")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(True)))


def check_unmatched_customers(customers: DataFrame, demographics: DataFrame,
                              locations: DataFrame) -> DataFrame:
    """Customers with no ERP demographics row or no ERP location row."""
    base = customers.select("cst_id", "cst_key")
    flagged = _has_match(base, demographics, "cst_key", "cid", "missing_demographics")
    flagged = _has_match(flagged, locations, "cst_key", "loc_cid", "missing_location")
    return flagged.filter(F.col("missing_demographics") | F.col("missing_location"))


def check_unmatched_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current products whose category id has no category row."""
    current = current_products(products).select("prd_id", "prd_key", "cat_id")
    flagged = _has_match(current, categories, "cat_id", "id", "_missing")
    return flagged.filter("_missing").drop("_missing")


# Coded silver columns profiled for review: (silver table, column).
PROFILED_COLUMNS = (
    ("crm_cust_info", "cst_marital_status"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_info", "gen"),
    ("erp_loc_info", "loc_country"),
    ("erp_px_category", "maintenance"),
)


def profile_code_values(silver: dict[str, DataFrame]) -> DataFrame:
    """Distinct values of each coded silver column; a profile, not a check."""
    parts = [distinct_values(silver[t], t, c) for t, c in PROFILED_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_checks(bronze: dict[str, DataFrame], silver: dict[str, DataFrame], star: Star,
                   as_of: dt.date | str | None = None) -> list[tuple[str, str, DataFrame]]:
    """Every check as (check name, inspected table, violating rows), in run order.

    Silver sales are read once for all rules on their lines.
    """
    s = silver
    sales = suspect_sales(s["crm_sales_details"])
    return [
        ("check_customer_ids", "silver.crm_cust_info", check_customer_ids(s["crm_cust_info"])),
        ("check_product_ids", "silver.crm_prd_info", check_product_ids(s["crm_prd_info"])),
        ("check_untrimmed_text", "silver.crm_cust_info",
         check_untrimmed_text(s["crm_cust_info"], s["crm_prd_info"], s["erp_px_category"])),
        ("check_product_cost", "silver.crm_prd_info", check_product_cost(s["crm_prd_info"])),
        ("check_product_dates", "silver.crm_prd_info", check_product_dates(s["crm_prd_info"])),
        ("check_sales_dates", "silver.crm_sales_details", check_sales_dates(sales)),
        ("check_raw_due_dates", "bronze.crm_sales_details",
         check_raw_due_dates(bronze["crm_sales_details"])),
        ("check_sales_equation", "silver.crm_sales_details", check_sales_equation(sales)),
        ("check_birthdates", "silver.erp_cust_info", check_birthdates(s["erp_cust_info"], as_of)),
        ("check_dimension_keys", "gold.dim_customers",
         check_dimension_keys(star.dim_customers, star.dim_products)),
        ("check_natural_keys", "gold.dim_customers",
         check_natural_keys(star.dim_customers, star.dim_products)),
        ("check_orphan_sales", "gold.fact_sales", check_orphan_sales(star.fact_sales)),
        ("check_duplicate_sales_lines", "bronze.crm_sales_details",
         check_duplicate_sales_lines(bronze["crm_sales_details"])),
        ("check_unmatched_customers", "silver.crm_cust_info",
         check_unmatched_customers(s["crm_cust_info"], s["erp_cust_info"], s["erp_loc_info"])),
        ("check_unmatched_categories", "silver.crm_prd_info",
         check_unmatched_categories(s["crm_prd_info"], s["erp_px_category"])),
    ]
