"""Silver layer: clean and conform each bronze table.

Each function takes the bronze DataFrame and returns the silver one. They
are narrow, row-by-row projections except two: customers keep only the
newest record per id, and product versions get their end dates rebuilt
from the next version's start. Both of those shuffle once, on their key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions.dates import as_date, int_to_date
from starlayer.functions.text import (COUNTRY_ALIASES, GENDER_ALIASES, GENDER_CODES,
                                      MARITAL_STATUS, PRODUCT_LINES, decode, normalize,
                                      strip_prefix, strip_separator, trim_spaces)
from starlayer.operators.ranking import latest_per_key, rebuild_validity


def customer_records(raw: DataFrame) -> DataFrame:
    """Row-by-row cleansing of customer records: ids kept, names trimmed,
    codes decoded. Records without an id are dropped; nothing is deduplicated."""
    return raw.filter(F.col("cst_id").isNotNull()).select(
        F.col("cst_id").cast("long").alias("cst_id"),
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
    )


def newest_customers(records: DataFrame) -> DataFrame:
    """The newest cleansed record per customer id; a missing create date loses.

    Ties are broken on the cleansed values, so picking the newest of
    already-picked rows plus new records gives the same row as picking
    from all records at once (merges and streams rely on this).
    """
    return latest_per_key(records, ["cst_id"], "cst_create_date").select(*records.columns)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Newest record per customer id, with trimmed names and decoded codes.

    Records without an id are dropped. Among several records of one id the
    latest create date wins and a missing date loses. The customer number
    is kept as sent (untrimmed): it is the key the ERP tables match on.
    """
    return newest_customers(customer_records(raw))


def clean_products(raw: DataFrame, category_chars: int = 5, number_from: int = 7,
                   missing_cost: int | None = 0) -> DataFrame:
    """Split the product key, fill missing cost, decode the line, rebuild end dates.

    The raw key is a category id (first ``category_chars`` characters, with
    ``-`` for ``_``) followed by the product number (from character
    ``number_from``). Raw end dates are unreliable, so each version of a raw
    key ends the day before the next version starts; the last stays open.
    With ``missing_cost=None`` an unknown cost stays NULL.
    """
    staged = raw.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        F.col("prd_key").alias("_raw_key"),
        F.replace(F.substring("prd_key", 1, category_chars), F.lit("-"), F.lit("_")).alias("cat_id"),
        F.substring("prd_key", number_from, 1 << 30).alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(missing_cost)).cast("int").alias("prd_cost"),
        decode("prd_line", PRODUCT_LINES).alias("prd_line"),
        F.to_date("prd_start_dt").alias("prd_start_dt"),
        F.lit(None).cast("date").alias("prd_end_dt"),
    )
    rebuilt = rebuild_validity(staged, "_raw_key", "prd_start_dt", "prd_end_dt")
    return rebuilt.select("prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
                          "prd_start_dt", "prd_end_dt")


def clean_sales(raw: DataFrame, price_as_written: bool = False, carry: tuple = ()) -> DataFrame:
    """Parse the integer dates and repair amount and price; no line is dropped.

    Every rule reads the raw values of the same line, in one projection.
    The amount becomes quantity times absolute price when it is missing,
    not positive, or disagrees with that product. A missing or non-positive
    price becomes raw amount divided by quantity, truncated. By default a
    valid price is kept; ``price_as_written=True`` applies the as-written
    rule instead, which replaces a valid price with the raw amount.
    ``carry`` adds extra columns (computed from the raw line) after the
    silver ones.
    """
    sales = F.col("sls_sales").cast("long")
    qty = F.col("sls_quantity").cast("long")
    price = F.col("sls_price").cast("long")
    expected = qty * F.abs(price)
    repaired_sales = (F.when(sales.isNull() | (sales <= 0), expected)
                      .when(expected.isNotNull() & (expected != sales), expected)
                      .otherwise(sales))
    derived_price = F.when(qty != 0, F.call_function("div", sales, qty))
    kept_price = sales if price_as_written else price
    repaired_price = F.when(price.isNull() | (price <= 0), derived_price).otherwise(kept_price)
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        repaired_sales.alias("sls_sales"),
        F.col("sls_quantity").cast("int").alias("sls_quantity"),
        repaired_price.alias("sls_price"),
        *carry,
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Remove hyphens from ids and normalise country spellings."""
    return raw.select(strip_separator("loc_cid").alias("loc_cid"),
                      normalize("loc_country", COUNTRY_ALIASES).alias("loc_country"))


def clean_demographics(raw: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Strip the ``NAS`` prefix, clear birthdates after ``as_of``, normalise gender."""
    day = as_date(as_of)
    return raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        F.when(F.col("bdate") <= F.lit(day), F.col("bdate")).alias("bdate"),
        normalize("gen", GENDER_ALIASES).alias("gen"),
    )


def clean_categories(raw: DataFrame) -> DataFrame:
    """Trim every text column; case and inner text are unchanged."""
    return raw.select(*[trim_spaces(c).alias(c) for c in ("id", "cat", "subcat", "maintenance")])


def build_silver(bronze: dict[str, DataFrame], as_of: dt.date | str | None = None,
                 price_as_written: bool = False) -> dict[str, DataFrame]:
    """All six silver tables from the six bronze tables, keyed by table name."""
    return {
        "crm_cust_info": clean_customers(bronze["crm_cust_info"]),
        "crm_prd_info": clean_products(bronze["crm_prd_info"]),
        "crm_sales_details": clean_sales(bronze["crm_sales_details"], price_as_written),
        "erp_cust_info": clean_demographics(bronze["erp_cust_info"], as_of),
        "erp_loc_info": clean_locations(bronze["erp_loc_info"]),
        "erp_px_category": clean_categories(bronze["erp_px_category"]),
    }
