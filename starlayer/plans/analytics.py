"""Sales analytics over the star schema.

Every function takes gold DataFrames and returns one result table. All of
them are group-by plans that Spark runs as a partial (map-side) plus a
final aggregation, so hot customers and products collapse before the
shuffle. Windows only run over already-aggregated rows (per year, month,
product name or category), never over raw sales lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions.bands import cost_band, customer_segment
from starlayer.functions.dates import month_start, months_crossed
from starlayer.functions.numbers import percent, tdiv, share_label
from starlayer.operators.joins import as_of_join
from starlayer.operators.ranking import global_sequence, next_in_key
from starlayer.operators.windows import (compare_to_average, compare_to_previous, grand_total,
                                         running_average, running_total, share_of_total)
from starlayer.plans.star import attach_customers, attach_products

# Approximate distinct counts: relative standard deviation of the sketch.
APPROX_RSD = 0.01


def dated(fact: DataFrame) -> DataFrame:
    """Sales lines that carry an order date."""
    return fact.filter(F.col("order_date").isNotNull())


def _year_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})


def sales_by_year(fact: DataFrame) -> DataFrame:
    """Yearly trend: total sales, lines with a customer, and quantity.

    ``total_customer`` counts lines that have a customer, not distinct
    customers; ``yearly_active_customers_approx`` estimates the latter.
    """
    return (dated(fact).groupBy(F.year("order_date").alias("order_year"))
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.count("customer_key").alias("total_customer"),
                 F.sum("quantity").cast("long").alias("total_quantity")))


def monthly_running_sales(fact: DataFrame) -> DataFrame:
    """Monthly sales with a running total and running mean price per year.

    The month's price is the truncated integer mean of its line prices; the
    running value is the truncated mean of those monthly means so far.
    """
    monthly = (_year_month(dated(fact)).groupBy("order_year", "order_month")
               .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                    tdiv(F.sum("price"), F.count("price")).alias("_avg_price")))
    out = running_total(monthly, ["order_year"], "order_month", "total_sales", "running_total_sales")
    out = running_average(out, ["order_year"], "order_month", "_avg_price", "running_avg_price")
    return out.select("order_year", "order_month", "total_sales", "running_total_sales", "running_avg_price")


def product_yearly_performance(fact: DataFrame, products: DataFrame | None) -> DataFrame:
    """Yearly sales per product name against its mean year and previous year."""
    lines = attach_products(dated(fact), products, ("product_name",))
    yearly = (lines.groupBy(F.year("order_date").alias("order_year"), "product_name")
              .agg(F.sum("sales_amount").cast("long").alias("total_sales")))
    out = compare_to_average(yearly, ["product_name"], "total_sales", "avg_sales", "diff_avg", "avg_label")
    out = compare_to_previous(out, ["product_name"], "order_year", "total_sales", "py_sales", "diff_py", "py_label")
    return out.select("order_year", "product_name", "total_sales", "avg_sales", "diff_avg", "avg_label",
                      "py_sales", "diff_py", "py_label")


def category_share(fact: DataFrame, products: DataFrame | None) -> DataFrame:
    """Each category's sales, all sales, and its share as a percentage label.

    Undated lines count; lines without a product or category form the NULL
    category.
    """
    lines = attach_products(fact, products, ("category",))
    grouped = lines.groupBy("category").agg(F.sum("sales_amount").cast("long").alias("total_sales"))
    return share_of_total(grouped, "total_sales", "percentage", total="overall_sales")


def cost_segments(products: DataFrame) -> DataFrame:
    """Number of current products per cost band."""
    return (products.groupBy(cost_band("cost").alias("segment"))
            .agg(F.count(F.lit(1)).alias("total_product")))


def customer_spend(fact: DataFrame) -> DataFrame:
    """Per customer key (lines without one form a NULL row): spend and lifespan."""
    return (fact.groupBy("customer_key")
            .agg(F.sum("sales_amount").cast("long").alias("total_spend"),
                 months_crossed(F.min("order_date"), F.max("order_date")).alias("lifespan")))


def customer_segments(fact: DataFrame) -> DataFrame:
    """Customers per spending segment (VIP, Regular, New Customer).

    Undated lines add to spend. The NULL-customer group gets a segment but
    counts zero customers.
    """
    spend = customer_spend(fact)
    return (spend.groupBy(customer_segment("total_spend", "lifespan").alias("customer_segment"))
            .agg(F.count("customer_key").alias("total_customer")))


def customers_by_age_group(report: DataFrame) -> DataFrame:
    """Customers of the customer report per age band."""
    return report.groupBy("age_group").agg(F.count("customer_number").alias("total_customer"))


def churn_indicators(report: DataFrame, inactive_months: int = 12) -> DataFrame:
    """Per segment: customers, repeat buyers, and customers lapsed for more
    than ``inactive_months`` months."""
    known = report.filter(F.col("customer_id").isNotNull())
    return (known.groupBy("customer_segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("total_order") > 1).alias("repeat_buyers"),
                 F.count_if(F.col("recency") > inactive_months).alias("lapsed_customers")))


def top_bottom_products(report: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best and ``n`` worst products by total sales; ties by key.

    Each list is a distributed top-k (per-partition candidates, then a
    merge), never a full sort of all products.
    """
    ranked = report.filter(F.col("product_key").isNotNull() & F.col("total_sales").isNotNull()) \
        .select("product_key", "product_name", "total_sales")
    top = ranked.orderBy(F.col("total_sales").desc(), F.col("product_key").asc()).limit(n)
    bottom = ranked.orderBy(F.col("total_sales").asc(), F.col("product_key").asc()).limit(n)
    w_top = Window.orderBy(F.col("total_sales").desc(), F.col("product_key").asc())
    w_bottom = Window.orderBy(F.col("total_sales").asc(), F.col("product_key").asc())
    return (top.select(F.lit("top").alias("list"), F.row_number().over(w_top).alias("rank"),
                       "product_key", "product_name", "total_sales")
            .unionByName(bottom.select(F.lit("bottom").alias("list"),
                                       F.row_number().over(w_bottom).alias("rank"),
                                       "product_key", "product_name", "total_sales")))


def product_share(report: DataFrame) -> DataFrame:
    """Each product's share of total revenue, as a real percentage."""
    known = report.filter(F.col("product_key").isNotNull()) \
        .select("product_key", "product_name", "total_sales")
    return (known.withColumn("overall_sales", grand_total(known, "total_sales"))
            .withColumn("share_pct", percent("total_sales", "overall_sales")))


def seasonal_sales(fact: DataFrame) -> DataFrame:
    """Sales, quantity and share per calendar month, all years together."""
    grouped = (dated(fact).groupBy(F.month("order_date").alias("order_month"))
               .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                    F.sum("quantity").cast("long").alias("total_quantity")))
    # The total is taken from the grouped months, thirteen rows at most, so sales are read once.
    overall = F.sum("total_sales").over(Window.partitionBy())
    return grouped.withColumn("_all", overall).select(
        *grouped.columns, share_label(F.col("total_sales"), F.col("_all")).alias("percentage"))


def product_line_sales(enriched: DataFrame) -> DataFrame:
    """Yearly sales, quantity and orders per product line."""
    return (dated(enriched).groupBy(F.year("order_date").alias("order_year"), "product_line")
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.sum("quantity").cast("long").alias("total_quantity"),
                 F.count_distinct("order_number").alias("total_orders")))


def _customer_months(fact: DataFrame) -> DataFrame:
    """One row per (customer, month) with a line, with its sales and the
    customer's first month. The window runs over these distinct pairs, which
    are few per customer however many lines a customer has."""
    pairs = (dated(fact).filter(F.col("customer_key").isNotNull())
             .groupBy("customer_key", month_start("order_date").alias("order_month"))
             .agg(F.sum("sales_amount").cast("long").alias("month_sales")))
    first = Window.partitionBy("customer_key")
    return pairs.withColumn("cohort_month", F.min("order_month").over(first))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-purchase monthly cohort active in each later month."""
    months = _customer_months(fact).withColumn("month_offset",
                                                months_crossed("cohort_month", "order_month"))
    sizes = (months.filter(F.col("month_offset") == 0).groupBy("cohort_month")
             .agg(F.count(F.lit(1)).alias("cohort_size")))
    active = months.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    percent("active_customers", "cohort_size").alias("retention_pct")))


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    """Per month: first-time versus returning customers and their sales."""
    months = _customer_months(fact)
    is_new = F.col("order_month") == F.col("cohort_month")
    return (months.groupBy("order_month")
            .agg(F.count_if(is_new).alias("new_customers"),
                 F.count_if(~is_new).alias("returning_customers"),
                 F.sum(F.when(is_new, F.col("month_sales"))).cast("long").alias("new_sales"),
                 F.sum(F.when(~is_new, F.col("month_sales"))).cast("long").alias("returning_sales")))


def monthly_active_customers(fact: DataFrame) -> DataFrame:
    """Exact monthly distinct customers, distinct orders and sales."""
    return (_year_month(dated(fact)).groupBy("order_year", "order_month")
            .agg(F.count_distinct("customer_key").alias("active_customers"),
                 F.count_distinct("order_number").alias("total_orders"),
                 F.sum("sales_amount").cast("long").alias("total_sales")))


def shipping_lead_times(fact: DataFrame) -> DataFrame:
    """Yearly days from order to shipment, late lines and lines shipped early."""
    shipped = fact.filter(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
    days = F.datediff("shipping_date", "order_date")
    return (shipped.groupBy(F.year("order_date").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg(days.cast("double")).alias("avg_ship_days"),
                 F.max(days).alias("max_ship_days"),
                 F.count_if(F.col("due_date").isNotNull()
                            & (F.col("due_date") < F.col("shipping_date"))).alias("late_lines"),
                 F.count_if(F.col("shipping_date") < F.col("order_date")).alias("early_lines")))


def customer_order_intervals(fact: DataFrame) -> DataFrame:
    """Per customer with two or more order dates: count, mean and largest gap."""
    days = (dated(fact).filter(F.col("customer_key").isNotNull())
            .select("customer_key", "order_date").distinct())
    w = Window.partitionBy("customer_key").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    per_customer = gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.datediff(F.max("order_date"), F.min("order_date")).alias("_span"),
        F.max("_gap").alias("max_gap_days"))
    return (per_customer.filter(F.col("order_days") >= 2)
            .select("customer_key", "order_days",
                    (F.col("_span") / (F.col("order_days") - 1)).cast("double").alias("mean_gap_days"),
                    "max_gap_days"))


def product_revenue_pareto(report: DataFrame) -> DataFrame:
    """Products ranked by sales with cumulative share; marks the first 80%.

    Ranking and the running sum use the distributed global sequence, so no
    single task sees every product.
    """
    ranked_input = (report.filter(F.col("product_key").isNotNull() & F.col("total_sales").isNotNull())
                    .select("product_key", "product_name", "total_sales",
                            (-F.col("total_sales")).alias("_neg_sales")))
    ranked = global_sequence(ranked_input, ["_neg_sales", "product_key"], "sales_rank",
                             running={"cumulative_sales": "total_sales"})
    out = ranked.withColumn("_all", grand_total(ranked, "total_sales"))
    out = out.withColumn("cumulative_pct", percent("cumulative_sales", "_all"))
    previous_pct = percent(F.col("cumulative_sales") - F.col("total_sales"), F.col("_all"))
    return out.select("product_key", "product_name", "total_sales",
                      F.col("sales_rank").cast("int").alias("sales_rank"), "cumulative_sales",
                      "cumulative_pct",
                      ((F.col("sales_rank") == 1) | (previous_pct < 80)).alias("in_top_80"))


def sales_by_gender_marital(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales, customers and orders per (gender, marital status)."""
    lines = attach_customers(dated(fact), customers, ("gender", "marital_status"))
    return (lines.groupBy("gender", "marital_status")
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.count_distinct("customer_key").alias("total_customers"),
                 F.count_distinct("order_number").alias("total_orders")))


def sales_by_country_year(enriched: DataFrame) -> DataFrame:
    """Yearly sales, quantity, orders and customers per customer country."""
    return (dated(enriched).groupBy(F.year("order_date").alias("order_year"), "country")
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.sum("quantity").cast("long").alias("total_quantity"),
                 F.count_distinct("order_number").alias("total_orders"),
                 F.count_distinct("customer_key").alias("total_customers")))


def sales_by_category_month(enriched: DataFrame) -> DataFrame:
    """Monthly sales, quantity and orders per product category."""
    return (_year_month(dated(enriched)).groupBy("order_year", "order_month", "category")
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.sum("quantity").cast("long").alias("total_quantity"),
                 F.count_distinct("order_number").alias("total_orders")))


def category_yearly_growth(enriched: DataFrame) -> DataFrame:
    """Each category's yearly sales against its previous year with sales."""
    yearly = (dated(enriched).groupBy("category", F.year("order_date").alias("order_year"))
              .agg(F.sum("sales_amount").cast("long").alias("total_sales")))
    out = compare_to_previous(yearly, ["category"], "order_year", "total_sales", "py_sales", "diff_py", "py_label")
    return out.select("category", "order_year", "total_sales", "py_sales", "diff_py",
                      F.when(F.col("py_sales") != 0, percent("diff_py", "py_sales")).alias("growth_pct"),
                      "py_label")


def yearly_active_customers_approx(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Yearly sales with sketched distinct customers and orders."""
    return (dated(fact).groupBy(F.year("order_date").alias("order_year"))
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.approx_count_distinct("customer_key", rsd).alias("approx_customers"),
                 F.approx_count_distinct("order_number", rsd).alias("approx_orders")))


def monthly_orders_approx(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Monthly sales with sketched distinct orders and customers."""
    return (_year_month(dated(fact)).groupBy("order_year", "order_month")
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.approx_count_distinct("order_number", rsd).alias("approx_orders"),
                 F.approx_count_distinct("customer_key", rsd).alias("approx_customers")))


# Presentation order of each analysis's result: (column, descending?) pairs,
# applied only when a result is shown (sorting is a global shuffle).
RESULT_ORDER = {
    "sales_by_year": [("order_year", False)],
    "monthly_running_sales": [("order_year", False), ("order_month", False)],
    "product_yearly_performance": [("product_name", False), ("order_year", False)],
    "category_share": [("total_sales", True)],
    "cost_segments": [("total_product", True)],
    "customer_segments": [("total_customer", True)],
    "check_sales_equation": [("sls_sales", False), ("sls_quantity", False), ("sls_price", False)],
    "top_bottom_products": [("list", True), ("rank", False)],
    "seasonal_sales": [("order_month", False)],
}


def order_result(df: DataFrame, name: str) -> DataFrame:
    """Sort a result for display in its analysis's order (NULL first ascending,
    last descending); results without a defined order are returned as they are."""
    keys = RESULT_ORDER.get(name)
    if not keys:
        return df
    return df.orderBy(*[F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c, desc in keys])


def product_versions(products: DataFrame) -> DataFrame:
    """Cost history per product number: one version per (number, start date),
    valid until the next version of the same number starts.

    Numbers match ignoring case and trailing spaces. Repeated starts keep
    the version with the highest id (then cost), so ranges never overlap.
    """
    keyed = (products.filter(F.col("prd_start_dt").isNotNull())
             .withColumn("_number", F.upper(F.rtrim("prd_key"))).filter(F.col("_number").isNotNull()))
    pick = Window.partitionBy("_number", "prd_start_dt").orderBy(F.col("prd_id").desc_nulls_last(),
                                                                 F.col("prd_cost").desc_nulls_last())
    unique = (keyed.withColumn("_rn", F.row_number().over(pick)).filter("_rn = 1")
              .select("_number", F.col("prd_id").alias("version_id"), F.col("prd_cost").alias("version_cost"),
                      F.col("prd_start_dt").alias("valid_from")))
    return next_in_key(unique, "_number", "valid_from", "valid_until")


def sales_margin_by_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue, cost of goods and gross margin, each dated sales line
    costed at the product version valid on its order date.

    Lines whose product has no version on that date, and lines whose version
    has no known cost (NULL), are counted apart and left out of cost, margin
    and the margin's revenue base.
    """
    lines = sales.filter(F.col("sls_order_dt").isNotNull()).select(
        F.year("sls_order_dt").alias("order_year"), "sls_order_dt", "sls_prd_key", "sls_sales", "sls_quantity")
    costed = as_of_join(lines, product_versions(products), F.upper(F.rtrim("sls_prd_key")), F.col("_number"),
                        F.col("sls_order_dt"), "valid_from", "valid_until")
    found = F.col("valid_from").isNotNull()
    matched = found & F.col("version_cost").isNotNull()
    yearly = costed.groupBy("order_year").agg(
        F.sum("sls_sales").cast("long").alias("total_sales"),
        F.count_if(matched).alias("matched_lines"),
        F.count_if(~found).alias("unmatched_lines"),
        F.count_if(found & ~matched).alias("unknown_cost_lines"),
        F.sum(F.when(matched, F.col("sls_quantity").cast("long") * F.col("version_cost"))).cast("long")
         .alias("cost_of_goods"),
        F.sum(F.when(matched, F.col("sls_sales"))).cast("long").alias("_matched_sales"))
    margin = F.col("_matched_sales") - F.col("cost_of_goods")
    return yearly.select("order_year", "total_sales", "matched_lines", "unmatched_lines",
                         "unknown_cost_lines", "cost_of_goods",
                         margin.alias("gross_margin"),
                         percent(margin, F.col("_matched_sales")).alias("margin_pct"))
