"""Customer and product reports: one row per customer or product.

Both start from dated fact lines, so entities without a dated sale are
absent, and all lines without a matching dimension row collapse into one
row with NULL attributes. The distinct counts are exact: each pair of a key
and a counted value is found first, which spreads a hot customer's or product's
lines over many tasks before the final merge.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions.bands import age_band, customer_segment, product_segment
from starlayer.functions.dates import as_date, months_crossed, years_crossed
from starlayer.functions.numbers import tdiv
from starlayer.functions.text import full_name
from starlayer.plans.analytics import APPROX_RSD, dated
from starlayer.plans.star import attach_customers, attach_products


def _averages(total: str, orders: str, lifespan: str, order_name: str, monthly_name: str) -> list:
    t = F.col(total)
    return [
        F.when(F.col(orders) == 0, F.lit(0).cast("long")).otherwise(tdiv(t, F.col(orders))).alias(order_name),
        F.when(F.col(lifespan) == 0, t).otherwise(tdiv(t, F.col(lifespan))).alias(monthly_name),
    ]


def _totals_per_key(lines: DataFrame, key: str, totals: list[Column], distinct: dict[str, str],
                    written: bool) -> DataFrame:
    """``totals`` of each ``key`` (NULL is one too) and, per name in ``distinct``, its column's distinct values.

    In a single aggregation, a task holds every line once per distinct count, each time with room for
    all totals. Lines that are ``written`` to a table are cheap to read again, so each count
    then reads and holds its own two columns only. Other lines would be computed again for each count.
    """
    counts = [F.count_distinct(column).alias(name) for name, column in distinct.items()]
    if not written:
        return lines.groupBy(key).agg(*totals, *counts)
    parts = lines.groupBy(key).agg(*totals)
    for count in counts:
        parts = parts.unionByName(lines.groupBy(key).agg(count), allowMissingColumns=True)
    # Every column has one value per key, and NULL in the rows of the other parts.
    return parts.groupBy(key).agg(*[F.max(c).alias(c) for c in parts.columns if c != key])


def report_customers(fact: DataFrame, customers: DataFrame, as_of: dt.date | str | None = None,
                     written: bool = False) -> DataFrame:
    """Per customer: orders, spend, quantity, products, recency, lifespan, age
    band, segment, average order value and average monthly spend.

    ``written`` says that ``fact`` is read from a table (see ``_totals_per_key``).
    """
    day = F.lit(as_date(as_of))
    # Names join the finished totals: they would widen every shuffled line.
    per_key = _totals_per_key(
        dated(fact), "customer_key",
        [F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
         F.min("order_date").alias("_first"), F.max("order_date").alias("_last")],
        {"total_order": "order_number", "total_products": "product_key"}, written)
    named = attach_customers(per_key, customers, ("customer_id", "customer_number", "first_name", "last_name", "birthdate"))
    # A customer id with several dimension rows has each of its lines once per row: amounts add up,
    # while orders and products are the same ones for every row.
    per_customer = (named.groupBy("customer_id", "customer_number", full_name("first_name", "last_name").alias("full_name"),
                                  years_crossed("birthdate", day).alias("age"))
                    .agg(F.max("total_order").alias("total_order"),
                         F.sum("total_sales").cast("long").alias("total_sales"),
                         F.sum("total_quantity").cast("long").alias("total_quantity"),
                         F.max("total_products").alias("total_products"),
                         F.max("_last").alias("last_order"),
                         months_crossed(F.min("_first"), F.max("_last")).alias("lifespan")))
    return per_customer.select(
        "customer_id", "customer_number", "full_name", "age",
        age_band("age").alias("age_group"),
        customer_segment("total_sales", "lifespan").alias("customer_segment"),
        "last_order",
        months_crossed("last_order", day).alias("recency"),
        "total_order", "total_sales", "total_quantity", "total_products", "lifespan",
        *_averages("total_sales", "total_order", "lifespan", "avg_order_value", "avg_monthly_spend"))


def report_products(fact: DataFrame, products: DataFrame, as_of: dt.date | str | None = None,
                    written: bool = False) -> DataFrame:
    """Per product: orders, customers, sales, quantity, recency, lifespan,
    performance band, mean selling price and average order and monthly revenue.

    ``written`` says that ``fact`` is read from a table (see ``_totals_per_key``).
    """
    day = F.lit(as_date(as_of))
    unit = F.when(F.col("quantity") != 0,
                  F.col("sales_amount").cast("double") / F.col("quantity").cast("double"))
    # Names join the finished totals: they would widen every shuffled line.
    per_product = _totals_per_key(
        dated(fact), "product_key",
        [F.max("order_date").alias("last_order"),
         months_crossed(F.min("order_date"), F.max("order_date")).alias("lifespan"),
         F.sum("sales_amount").cast("long").alias("total_sales"),
         F.sum("quantity").cast("long").alias("total_quantity_sold"),
         # Decimals add up to the same sum in any order, doubles do not.
         F.round(F.avg(unit.cast("decimal(28,10)")).cast("double"), 1).alias("avg_selling_price")],
        {"total_order": "order_number", "unique_customer": "customer_key"}, written)
    return attach_products(per_product, products, ("product_name", "category", "subcategory")).select(
        "product_key", "product_name", "category", "subcategory", "last_order",
        months_crossed("last_order", day).alias("recency"),
        product_segment("total_sales").alias("product_segment"),
        "lifespan", "total_order", "unique_customer", "total_sales", "total_quantity_sold",
        "avg_selling_price",
        *_averages("total_sales", "total_order", "lifespan", "avg_order_value", "avg_monthly_revenue"))


def report_products_approx(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Product report totals with sketched distinct orders and customers.

    The sketches merge map-side, so no exact distinct expansion is needed
    when the fact is very large. A sketch of few values is small, so that many
    products with few orders each cost no more than their lines.
    """
    # 2^k registers give a relative standard deviation of about 0.83 / sqrt(2^k).
    k = F.lit(min(21, max(4, math.ceil(2 * math.log2(0.83 / rsd)))))

    def estimate(c: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, k)), F.lit(0)).cast("long")

    return (dated(fact).groupBy("product_key")
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.sum("quantity").cast("long").alias("total_quantity_sold"),
                 estimate("order_number").alias("approx_total_order"),
                 estimate("customer_key").alias("approx_unique_customer")))
