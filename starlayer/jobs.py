"""Runnable jobs: each takes a session and the landing folder of the six
extracts and returns its result as a DataFrame.

These are the entry points a scheduler or a notebook calls. Each builds
what it needs from the extracts (bronze, silver, then gold) as one lazy
plan; the only eager work is the numbering of the dimensions, which pins
them in the shared checkpoint folder so the fact and every analysis see
the same surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlayer.plans import analytics, forecasts, learning, patterns, quality, reports, silver, star
from starlayer.session import fresh_dir
from starlayer.sources.extracts import read_source, read_sources


def bronze(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six extracts of a landing folder, typed as bronze."""
    return read_sources(spark, root)


def silver_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six silver tables built from a landing folder."""
    return silver.build_silver(bronze(spark, root))


def gold(spark: SparkSession, root: str, product_columns: tuple = (),
         customer_columns: tuple = ()) -> star.Star:
    """The star schema; the fact carries the named dimension attributes along
    so the analysis needs no second join to a dimension."""
    return star.build_star(silver_tables(spark, root), product_columns, customer_columns)


def _fact_with(spark: SparkSession, root: str, products: tuple = (), customers: tuple = ()) -> DataFrame:
    return gold(spark, root, products, customers).fact_sales


def _lines(spark: SparkSession, root: str, *products: str) -> DataFrame:
    """Sales lines with product attributes, for analyses that need no surrogate key."""
    return star.sales_lines(silver_tables(spark, root), products)


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    g = gold(spark, root, star.PRODUCT_ATTRIBUTES, star.CUSTOMER_ATTRIBUTES)
    return star.enrich_sales(g.fact_sales, g.dim_customers, g.dim_products)


def _customer_report(spark: SparkSession, root: str) -> DataFrame:
    g = gold(spark, root)
    return reports.report_customers(g.fact_sales, g.dim_customers)


def _product_report(spark: SparkSession, root: str) -> DataFrame:
    g = gold(spark, root)
    return reports.report_products(g.fact_sales, g.dim_products)


# Silver tables.

def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Silver customers: newest record per id, trimmed names, decoded codes."""
    return silver.clean_customers(read_source(spark, root, "crm_cust_info"))


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """Silver products: split key, filled cost, decoded line, rebuilt end dates."""
    return silver.clean_products(read_source(spark, root, "crm_prd_info"))


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales: parsed dates and repaired amounts and prices; no line dropped."""
    return silver.clean_sales(read_source(spark, root, "crm_sales_details"))


def clean_sales_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales with the as-written price rule (a valid price becomes the amount)."""
    return silver.clean_sales(read_source(spark, root, "crm_sales_details"), price_as_written=True)


def clean_locations(spark: SparkSession, root: str) -> DataFrame:
    """Silver locations: ids without hyphens, normalised countries."""
    return silver.clean_locations(read_source(spark, root, "erp_loc_info"))


def clean_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Silver demographics: ids without the NAS prefix, no future birthdates, normalised gender."""
    return silver.clean_demographics(read_source(spark, root, "erp_cust_info"))


def clean_categories(spark: SparkSession, root: str) -> DataFrame:
    """Silver categories: every text column trimmed."""
    return silver.clean_categories(read_source(spark, root, "erp_px_category"))


# Gold relations.

def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with ERP attributes and dense keys."""
    s = silver_tables(spark, root)
    return star.dim_customers(s["crm_cust_info"], s["erp_cust_info"], s["erp_loc_info"])


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension (current versions) with categories and dense keys."""
    s = silver_tables(spark, root)
    return star.dim_products(s["crm_prd_info"], s["erp_px_category"])


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact: every silver line with product and customer surrogate keys."""
    return gold(spark, root).fact_sales


def enrich_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every fact line with its customer and product attributes."""
    return _enriched(spark, root)


# Analytics.

def sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales, customer lines and quantity."""
    return analytics.sales_by_year(_lines(spark, root))


def monthly_running_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales with running total and running mean price per year."""
    return analytics.monthly_running_sales(_lines(spark, root))


def product_yearly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales per product name against its mean and previous year."""
    return analytics.product_yearly_performance(_lines(spark, root, "product_name"), None)


def category_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's sales and share of all sales."""
    return analytics.category_share(_lines(spark, root, "category"), None)


def cost_segments(spark: SparkSession, root: str) -> DataFrame:
    """Current products per cost band."""
    s = silver_tables(spark, root)
    return analytics.cost_segments(star.product_rows(s["crm_prd_info"], s["erp_px_category"]))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customers per spending segment (VIP, Regular, New Customer)."""
    return analytics.customer_segments(gold(spark, root).fact_sales)


def report_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer report: orders, spend, recency, lifespan, bands and averages."""
    return _customer_report(spark, root)


def report_products(spark: SparkSession, root: str) -> DataFrame:
    """Product report: orders, customers, sales, recency, band and averages."""
    return _product_report(spark, root)


def report_products_approx(spark: SparkSession, root: str) -> DataFrame:
    """Product report totals with sketched distinct orders and customers."""
    return reports.report_products_approx(gold(spark, root).fact_sales)


def customers_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Customers of the customer report per age band."""
    return analytics.customers_by_age_group(_customer_report(spark, root))


def churn_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Customers, repeat buyers and lapsed customers per segment."""
    return analytics.churn_indicators(_customer_report(spark, root))


def top_bottom_products(spark: SparkSession, root: str) -> DataFrame:
    """The five best and five worst products by sales."""
    # Both lists come from one written report, so sales are read once.
    path = fresh_dir(spark, "product-report")
    _product_report(spark, root).select("product_key", "product_name", "total_sales").write.parquet(path)
    return analytics.top_bottom_products(spark.read.parquet(path))


def product_share(spark: SparkSession, root: str) -> DataFrame:
    """Each product's share of revenue."""
    return analytics.product_share(_product_report(spark, root))


def product_revenue_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by sales with cumulative share and the first 80% marked."""
    return analytics.product_revenue_pareto(_product_report(spark, root))


def seasonal_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales and share per calendar month across years."""
    return analytics.seasonal_sales(_lines(spark, root))


def product_line_sales(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales, quantity and orders per product line."""
    return analytics.product_line_sales(_lines(spark, root, "product_line"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-purchase cohort active in later months."""
    return analytics.customer_cohort_retention(gold(spark, root).fact_sales)


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per month, first-time versus returning customers and their sales."""
    return analytics.new_vs_returning_customers(gold(spark, root).fact_sales)


def monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Exact monthly distinct customers and orders, and sales."""
    return analytics.monthly_active_customers(gold(spark, root).fact_sales)


def shipping_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Yearly days from order to shipment, late and early lines."""
    return analytics.shipping_lead_times(_lines(spark, root))


def customer_order_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, gaps in days between successive order dates."""
    return analytics.customer_order_intervals(gold(spark, root).fact_sales)


def sales_by_gender_marital(spark: SparkSession, root: str) -> DataFrame:
    """Sales, customers and orders per gender and marital status."""
    g = gold(spark, root, customer_columns=("gender", "marital_status"))
    return analytics.sales_by_gender_marital(g.fact_sales, g.dim_customers)


def sales_by_country_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales, orders and customers per customer country."""
    return analytics.sales_by_country_year(_fact_with(spark, root, customers=("country",)))


def sales_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales, quantity and orders per category."""
    return analytics.sales_by_category_month(_lines(spark, root, "category"))


def category_yearly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Each category's yearly sales against its previous year."""
    return analytics.category_yearly_growth(_lines(spark, root, "category"))


def sales_margin_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue, cost of goods and margin, costed at the version valid on each order date."""
    products = silver.clean_products(read_source(spark, root, "crm_prd_info"), missing_cost=None)
    return analytics.sales_margin_by_year(clean_sales(spark, root), products)


def yearly_active_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales with sketched distinct customers and orders."""
    return analytics.yearly_active_customers_approx(gold(spark, root).fact_sales)


def monthly_orders_approx(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales with sketched distinct orders and customers."""
    return analytics.monthly_orders_approx(gold(spark, root).fact_sales)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products bought in the same order, and how much more often than chance."""
    g = gold(spark, root, product_columns=("product_number",))
    return patterns.products_bought_together(g.fact_sales, g.dim_products)


def customer_segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Customers moving between spending segments from year to year."""
    return patterns.customer_segment_migration(gold(spark, root).fact_sales)


def forecast_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales forecast per category for six months, tested on the last six."""
    return forecasts.forecast_category_sales(sales_by_category_month(spark, root))


def reconcile_sales_layers(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales in the extract, silver and gold, and what changed between them."""
    return patterns.reconcile_sales_layers(read_source(spark, root, "crm_sales_details"), gold(spark, root).fact_sales)


def sales_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Sales, orders and customers from the grand total down to subcategory, country and month."""
    return patterns.sales_drilldown(_fact_with(spark, root, ("category", "subcategory"), ("country",)))


def suggest_key_matches(spark: SparkSession, root: str) -> DataFrame:
    """Likely partners for customer and category keys that match nothing."""
    s = silver_tables(spark, root)
    return patterns.suggest_key_matches(s["crm_cust_info"], s["erp_cust_info"], s["erp_loc_info"], s["crm_prd_info"], s["erp_px_category"])


# Data-quality checks.

def check_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Silver customer ids that are NULL or repeated."""
    return quality.check_customer_ids(clean_customers(spark, root))


def check_product_ids(spark: SparkSession, root: str) -> DataFrame:
    """Silver product version ids that are NULL or repeated."""
    return quality.check_product_ids(clean_products(spark, root))


def check_untrimmed_text(spark: SparkSession, root: str) -> DataFrame:
    """Customer keys, product names and category text with outer spaces."""
    return quality.check_untrimmed_text(clean_customers(spark, root), clean_products(spark, root),
                                        clean_categories(spark, root))


def check_product_cost(spark: SparkSession, root: str) -> DataFrame:
    """Silver products with missing or negative cost."""
    return quality.check_product_cost(clean_products(spark, root))


def check_product_dates(spark: SparkSession, root: str) -> DataFrame:
    """Silver product versions ending before they start."""
    return quality.check_product_dates(clean_products(spark, root))


def check_sales_dates(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales lines ordered after shipping or due date."""
    return quality.check_sales_dates(clean_sales(spark, root))


def check_raw_due_dates(spark: SparkSession, root: str) -> DataFrame:
    """Invalid raw integer due dates in the sales extract."""
    return quality.check_raw_due_dates(read_source(spark, root, "crm_sales_details"))


def check_sales_equation(spark: SparkSession, root: str) -> DataFrame:
    """Distinct amount, quantity and price combinations breaking the equation."""
    return quality.check_sales_equation(clean_sales(spark, root))


def check_birthdates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct implausibly old or future birthdates."""
    return quality.check_birthdates(clean_demographics(spark, root))


def check_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated surrogate keys in the dimensions."""
    s = silver_tables(spark, root)
    customers = star.dim_customers(s["crm_cust_info"], s["erp_cust_info"], s["erp_loc_info"])
    products = star.dim_products(s["crm_prd_info"], s["erp_px_category"])
    return quality.check_dimension_keys(customers, products)


def check_natural_keys(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys repeated in the dimensions (they multiply fact lines)."""
    s = silver_tables(spark, root)
    customers = star.dim_customers(s["crm_cust_info"], s["erp_cust_info"], s["erp_loc_info"])
    products = star.dim_products(s["crm_prd_info"], s["erp_px_category"])
    return quality.check_natural_keys(customers, products)


def check_orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines missing their product or customer."""
    return quality.check_orphan_sales(gold(spark, root).fact_sales)


def check_duplicate_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales lines repeated in every column."""
    return quality.check_duplicate_sales_lines(read_source(spark, root, "crm_sales_details"))


def check_unmatched_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers without ERP demographics or location."""
    return quality.check_unmatched_customers(clean_customers(spark, root), clean_demographics(spark, root),
                                             clean_locations(spark, root))


def check_unmatched_categories(spark: SparkSession, root: str) -> DataFrame:
    """Current products whose category id has no category."""
    return quality.check_unmatched_categories(clean_products(spark, root), clean_categories(spark, root))


def profile_code_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of the coded silver columns."""
    return quality.profile_code_values(silver_tables(spark, root))


# Learned customer analytics.

def customer_rfm_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customers clustered on recency, frequency and spend."""
    return learning.customer_rfm_clusters(gold(spark, root).fact_sales)


def churn_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's learned risk of lapsing."""
    return learning.churn_risk_scores(gold(spark, root).fact_sales)
