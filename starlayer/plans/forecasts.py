"""Monthly sales forecasts per category, with a test against the last known months."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON = 6
SCHEMA = "category string, order_month date, kind string, actual_sales long, forecast_sales double"


def seasonal_profile(sales: np.ndarray) -> np.ndarray:
    """Mean share of each month in a year, over whole years that end with the series; even shares without sales."""
    years = sales[len(sales) % 12:].reshape(-1, 12)
    totals = years.sum(axis=1, keepdims=True)
    return np.where(totals > 0, years / np.where(totals > 0, totals, 1), 1 / 12).mean(axis=0)


def forecast(own: np.ndarray, everything: np.ndarray, months: int = HORIZON) -> np.ndarray:
    """The next ``months`` of a category, given its monthly sales and those of all categories.

    Half of the forecast is the same month of last year. The other half deals
    out last year's sum by a seasonal profile, the mean of the category's own one and
    that of all sales. Both grow as all sales did over the last year, since a single
    category's growth is too noisy. Under a year of history gives its mean,
    under two years no growth.
    """
    if len(own) < 12:
        return np.full(months, own.mean() if len(own) else 0.0)
    before = everything[-24:-12].sum() if len(own) >= 24 else 0
    growth = max(everything[-12:].sum(), 0) / before if before > 0 else 1.0
    profile = (seasonal_profile(own) + seasonal_profile(everything)) / 2
    ahead = np.arange(months) % 12
    return growth * (own[-12:][ahead] + profile[ahead] * own[-12:].sum()) / 2


def forecast_category_sales(monthly: DataFrame) -> DataFrame:
    """Six tested and six future months per category.

    ``monthly`` holds ``order_year, order_month, category, total_sales``; months
    without a row count as 0. The tested months, the last six known ones, are forecast from earlier
    months only. The rows are few, one per category and calendar month.
    """
    span = Window.partitionBy()
    known = monthly.select("category", F.make_date("order_year", "order_month", F.lit(1)).alias("month"), "total_sales")
    grid = (known.withColumns({"first": F.min("month").over(span), "last": F.max("month").over(span)})
            .groupBy("category").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select("category", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")))
    filled = (grid.unionByName(known, allowMissingColumns=True).groupBy("category", "month")
              .agg(F.coalesce(F.sum("total_sales"), F.lit(0)).cast("long").alias("sales"))
              .withColumn("everything", F.sum("sales").over(Window.partitionBy("month"))))

    def predict(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        own, everything = rows["sales"].to_numpy(float), rows["everything"].to_numpy(float)
        last = pd.Timestamp(rows["month"].iloc[-1])
        months = [(last + pd.DateOffset(months=k)).date() for k in range(1 - HORIZON, 1 + HORIZON)]
        actual = [0] * max(0, HORIZON - len(own)) + [int(x) for x in own[-HORIZON:]]
        return pd.DataFrame({
            "category": rows["category"].iloc[0], "order_month": months,
            "kind": ["test"] * HORIZON + ["future"] * HORIZON, "actual_sales": pd.array(actual + [None] * HORIZON, dtype="Int64"),
            "forecast_sales": np.concatenate([forecast(own[:-HORIZON], everything[:-HORIZON]), forecast(own, everything)])})

    return filled.groupBy("category").applyInPandas(predict, SCHEMA)
