"""Baskets, segment moves, forecasts, drill-down, reconciliation and key suggestions on rows counted by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from starlayer import jobs
from starlayer.plans.forecasts import forecast, forecast_category_sales

FACT = "order_number string, product_key long, product_number string, customer_key long, order_date date, sales_amount long"


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT)


def test_yearly_counts_of_segments_carry_over(spark, odd):
    rows = jobs.customer_segment_migration(spark, odd).collect()
    years = sorted({r.order_year for r in rows})
    for before, year in zip(years, years[1:]):
        def counts(y, side):
            return {s: sum(r.customers for r in rows if r.order_year == y and r[side] == s) for s in {r[side] for r in rows if r.order_year == y} - {None}}
        assert counts(year, "from_segment") == counts(before, "to_segment")


@pytest.mark.parametrize("sample", ["small", "odd"])
def test_forecasts_are_about_as_good_as_last_year(spark, request, sample):
    root = request.getfixturevalue(sample)
    months = {(r.category, r.order_year, r.order_month): r.total_sales or 0 for r in jobs.sales_by_category_month(spark, root).collect()}
    rows = jobs.forecast_category_sales(spark, root).collect()
    tested = [r for r in rows if r.kind == "test"]
    assert len(rows) == 12 * len({c for c, _, _ in months}) and len(tested) * 2 == len(rows)
    assert all(r.actual_sales == months.get((r.category, r.order_month.year, r.order_month.month), 0) for r in tested)
    last_year = [months.get((r.category, r.order_month.year - 1, r.order_month.month), 0) for r in tested]
    error = sum(abs(r.forecast_sales - r.actual_sales) for r in tested)
    assert error <= 1.2 * sum(abs(a - r.actual_sales) for a, r in zip(last_year, tested))


def test_months_without_sales_and_short_histories(spark):
    rows = [(2023, 1, "a", 12), (2023, 3, "a", None), (2023, 9, None, 5), (2024, 2, "a", 12)]
    out = forecast_category_sales(spark.createDataFrame(rows, "order_year int, order_month int, category string, total_sales long")).collect()
    assert len(out) == 24 and all(r.forecast_sales is not None for r in out)
    assert [r.actual_sales for r in sorted(out, key=lambda r: r.order_month) if r.category == "a"][:6] == [0, 0, 0, 0, 0, 12]
    assert forecast_category_sales(spark.createDataFrame([], "order_year int, order_month int, category string, total_sales long")).count() == 0


def test_a_season_that_grows_is_continued():
    season = np.array([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 24.0])
    own = np.concatenate([season, 2 * season, 4 * season])
    assert np.allclose(forecast(own, own, 6), 8 * season[:6])


def test_every_level_adds_up_to_the_total(spark, odd):
    rows = jobs.sales_drilldown(spark, odd).collect()
    levels = {}
    for r in rows:
        levels.setdefault((r.product_level, r.place_level, r.time_level), []).append(r.total_sales or 0)
    assert len(levels) == 18 and len(levels["all", "all", "all"]) == 1
    assert {sum(v) for v in levels.values()} == {levels["all", "all", "all"][0]}
