"""Gold layer: the star schema of customers, products and sales lines.

Dimensions get dense surrogate keys in a global order; the fact swaps the
natural keys of every silver sales line for those surrogates. Fact and
dimensions are always built together, so their keys agree. Dimensions are
materialised once (the numbering pins them in the shared folder) and then
reused by the fact and by every analysis that reads them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions.text import NOT_AVAILABLE, match_key
from starlayer.operators.joins import left_join_on
from starlayer.operators.projection import conform_columns
from starlayer.operators.ranking import surrogate_key


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension's rows without their keys: silver customers with ERP birthdate, gender and country.

    Both ERP tables match the customer number ignoring case and trailing
    spaces. A customer with several ERP matches gets one row per matching
    pair. Gender comes from the CRM record unless it is unknown there.
    """
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("loc_cid").alias("_loc_cid"), "loc_country")
    joined = left_join_on(customers, demo, match_key("cst_key"), match_key("_demo_cid"))
    joined = left_join_on(joined, loc, match_key("cst_key"), match_key("_loc_cid"))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("loc_country").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.when(F.col("cst_gndr") != NOT_AVAILABLE, F.col("cst_gndr"))
         .otherwise(F.coalesce(F.col("gen"), F.lit(NOT_AVAILABLE))).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension, with keys numbered by customer id."""
    return surrogate_key(customer_rows(customers, demographics, locations), ["customer_id"], "customer_key")


def current_products(products: DataFrame) -> DataFrame:
    """Product versions that are still open (no end date)."""
    return products.filter(F.col("prd_end_dt").isNull())


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension's rows without their keys: current versions with their category and subcategory.

    Products whose category id has no category row keep NULL category
    columns. The
    category table is small and fixed, so Spark broadcasts it by its own
    size check; were it ever large, the same plan joins by shuffle.
    """
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    joined = left_join_on(current_products(products), cats, match_key("cat_id"), match_key("_cat_id"))
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension, with keys numbered by start date, then product number."""
    return surrogate_key(product_rows(products, categories), ["start_date", "product_number"], "product_key")


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
               product_columns: tuple = (), customer_columns: tuple = ()) -> DataFrame:
    """Sales fact: each silver line with product and customer surrogate keys.

    Lines without a matching dimension row stay, with a NULL key. The
    product match is on the current version, ignoring case and trailing
    spaces; the customer match is on the customer id.

    ``product_columns`` and ``customer_columns`` carry dimension attributes
    along from the same matching rows, after the fact's own columns. An
    analysis that needs them then skips a second join of every line to the
    dimension by surrogate key, which at scale is a whole extra shuffle.
    """
    prod = products.select(F.col("product_key"), F.col("product_number").alias("_pn"), *product_columns)
    cust = customers.select(F.col("customer_key"), F.col("customer_id").alias("_cid"), *customer_columns)
    lines = left_join_on(sales, prod, match_key("sls_prd_key"), match_key("_pn"))
    lines = left_join_on(lines, cust, F.col("sls_cust_id"), F.col("_cid"))
    return conform_columns(lines, FACT_SOURCES, *product_columns, *customer_columns)


# Fact columns and the silver (or joined) columns they come from.
FACT_SOURCES = {
    "order_number": "sls_ord_num", "product_key": "product_key", "customer_key": "customer_key",
    "order_date": "sls_order_dt", "shipping_date": "sls_ship_dt", "due_date": "sls_due_dt",
    "sales_amount": "sls_sales", "quantity": "sls_quantity", "price": "sls_price",
}
FACT_COLUMNS = tuple(FACT_SOURCES)
CUSTOMER_ATTRIBUTES = ("customer_number", "first_name", "last_name", "country", "gender", "birthdate")
PRODUCT_ATTRIBUTES = ("product_name", "category", "subcategory", "product_line", "cost")


def attach_customers(fact: DataFrame, customers: DataFrame, columns=CUSTOMER_ATTRIBUTES) -> DataFrame:
    """Attach customer attributes by surrogate key (unique, so no line repeats).

    Attributes the fact already carries are not looked up again.
    """
    missing = [c for c in columns if c not in fact.columns]
    if not missing:
        return fact
    dim = customers.select(F.col("customer_key").alias("_ck"), *missing)
    return left_join_on(fact, dim, F.col("customer_key"), F.col("_ck")).drop("_ck")


def attach_products(fact: DataFrame, products: DataFrame, columns=PRODUCT_ATTRIBUTES) -> DataFrame:
    """Attach product attributes by surrogate key (unique, so no line repeats).

    Attributes the fact already carries are not looked up again.
    """
    missing = [c for c in columns if c not in fact.columns]
    if not missing:
        return fact
    dim = products.select(F.col("product_key").alias("_pk"), *missing)
    return left_join_on(fact, dim, F.col("product_key"), F.col("_pk")).drop("_pk")


def enrich_sales(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Wide sales table: every fact line with its customer and product attributes."""
    wide = attach_products(attach_customers(fact, customers), products)
    return wide.select(*FACT_COLUMNS, *CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES)


@dataclass
class Star:
    """The three gold relations, built together so their keys agree."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    def relations(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "fact_sales": self.fact_sales}


def build_dimensions(silver: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Customer and product dimensions, numbered at the same time.

    The two numberings are independent Spark jobs that each use few tasks,
    so they are submitted from two driver threads and share the cluster.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers = pool.submit(dim_customers, silver["crm_cust_info"], silver["erp_cust_info"],
                                silver["erp_loc_info"])
        products = pool.submit(dim_products, silver["crm_prd_info"], silver["erp_px_category"])
        return customers.result(), products.result()


def sales_lines(silver: dict[str, DataFrame], product_columns: tuple = (), customer_columns: tuple = ()) -> DataFrame:
    """The sales fact for analyses that need attributes but no surrogate keys.

    Lines and repeated matches are those of ``fact_sales``, but the dimensions
    are neither numbered nor written: a key column only tells whether the line has
    a match (1) or not (NULL).
    """
    found = F.lit(1).cast("long")
    products = product_rows(silver["crm_prd_info"], silver["erp_px_category"]).withColumn("product_key", found)
    customers = (customer_rows(silver["crm_cust_info"], silver["erp_cust_info"], silver["erp_loc_info"]).withColumn("customer_key", found))
    return fact_sales(silver["crm_sales_details"], products, customers, product_columns, customer_columns)


def build_star(silver: dict[str, DataFrame], product_columns: tuple = (),
               customer_columns: tuple = ()) -> Star:
    """Dimensions and fact from the six silver tables; the fact may carry
    dimension attributes along (see ``fact_sales``)."""
    customers, products = build_dimensions(silver)
    fact = fact_sales(silver["crm_sales_details"], products, customers, product_columns, customer_columns)
    return Star(customers, products, fact)
