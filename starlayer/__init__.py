"""starlayer: a PySpark sales warehouse.

Raw CRM and ERP extracts become bronze tables, cleaned silver tables and a
gold star schema (customers, products, sales lines); on top sit sales
analytics, customer and product reports, dashboard tables, learned
customer segments and churn risk, and data-quality checks. ``jobs`` runs
any of them from a landing folder; ``plans.pipeline`` runs the whole
warehouse.
"""
