"""Hand-computed cases for the cleansing, date, band and label rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starlayer.functions import dates, numbers, text
from starlayer.plans import silver

SALES_SCHEMA = ("sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
                "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT")


def _one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_sales_repair_reads_raw_values(spark):
    # (raw sales, quantity, raw price) -> (sales, price, price as written)
    cases = [
        ((20, 2, 10), (20, 10, 20)),
        ((None, 2, 10), (20, 10, None)),
        ((-20, 2, 10), (20, 10, -20)),
        ((25, 2, 10), (20, 10, 25)),
        ((20, 2, -10), (20, 10, 10)),
        ((25, 2, None), (25, 12, 12)),
        ((20, 2, 0), (0, 10, 10)),
        ((None, 2, -10), (20, None, None)),
        ((20, 0, None), (20, None, None)),
        ((-7, 2, None), (None, -3, -3)),
    ]
    rows = [("SO1", "P", 1, 20110228, 20110301, 20110305, s, q, p) for (s, q, p), _ in cases]
    raw = spark.createDataFrame(rows, SALES_SCHEMA)
    kept = silver.clean_sales(raw).select("sls_sales", "sls_price").collect()
    written = silver.clean_sales(raw, price_as_written=True).select("sls_price").collect()
    for (_, want), got, got_written in zip(cases, kept, written):
        assert (got[0], got[1], got_written[0]) == want


def test_integer_dates(spark):
    got = _one(spark, dates.int_to_date, [20110228, 0, 12345, 20110230, 20110299, None, -2011022], "int")
    assert got == [dt.date(2011, 2, 28), None, None, None, None, None, None]


def test_code_decoding(spark):
    assert _one(spark, lambda c: text.decode(c, text.GENDER_CODES), [" f", "Female", None, "m "]) == \
        ["Female", "n/a", "n/a", "Male"]
    assert _one(spark, lambda c: text.normalize(c, text.GENDER_ALIASES), ["m", "Female ", " ", "X", None]) == \
        ["Male", "Female", "n/a", "X", "n/a"]
    assert _one(spark, lambda c: text.normalize(c, text.COUNTRY_ALIASES), [" usa", "de", "Deutschland ", ""]) == \
        ["United States", "Germany", "Deutschland", "n/a"]


def test_prefix_and_separator(spark):
    assert _one(spark, lambda c: text.strip_prefix(c, "NAS"), ["NASCU1", "CUNAS1", "nas CU2 ", " CU3"]) == \
        ["CU1", "CUNAS1", "CU2", " CU3"]
    assert _one(spark, text.strip_separator, ["CS-0001-2", None]) == ["CS00012", None]


def test_match_key_ignores_case_and_trailing_spaces(spark):
    assert _one(spark, text.match_key, ["ab ", " ab", None]) == ["AB", " AB", None]


def test_month_and_year_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 31), dt.date(2020, 2, 1)),
                                (dt.date(2020, 12, 31), dt.date(2021, 1, 1))], "a date, b date")
    got = df.select(dates.months_crossed("a", "b"), dates.years_crossed("a", "b")).collect()
    assert [tuple(r) for r in got] == [(1, 0), (1, 1)]


def test_percentage_labels(spark):
    df = spark.createDataFrame([(1, 2), (1, 8), (307, 10000), (1, 3), (2, 3), (0, 5), (-1, 8), (1, 0),
                                (1005, 100000)], "p long, w long")
    got = [r[0] for r in df.select(numbers.share_label("p", "w")).collect()]
    assert got == ["50%", "12.5%", "3.07%", "33.33%", "66.67%", "0%", "-12.5%", None, "1.01%"]


def test_truncating_division(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, 0), (None, 3)], "a long, b long")
    assert [r[0] for r in df.select(numbers.tdiv("a", "b")).collect()] == [3, -3, None, None]


def test_full_name_keeps_space_for_missing_parts(spark):
    df = spark.createDataFrame([("A", "B"), (None, "B"), (None, None)], "f string, l string")
    assert [r[0] for r in df.select(text.full_name("f", "l")).collect()] == ["A B", " B", " "]


def test_integer_dates_against_python_parsing(spark):
    import random
    rng = random.Random(11)
    values = ([rng.randint(19000101, 20991231) for _ in range(400)]
              + [rng.randint(-99999999, 99999999) for _ in range(100)]
              + [rng.randint(0, 9999999) for _ in range(50)] + [20000229, 19000229, 20240229, 20230229])

    def python_date(v):
        text = str(v)
        if v <= 0 or len(text) != 8:
            return None
        try:
            return dt.datetime.strptime(text, "%Y%m%d").date()
        except ValueError:
            return None

    got = _one(spark, dates.int_to_date, values, "int")
    assert got == [python_date(v) for v in values]


def test_percentage_labels_against_exact_fractions(spark):
    import random
    from fractions import Fraction
    rng = random.Random(5)
    pairs = [(rng.randint(-10**9, 10**9), rng.randint(1, 10**9) * rng.choice([1, -1])) for _ in range(300)]
    pairs += [(rng.randint(0, 400), 400) for _ in range(100)]

    def label(p, w):
        exact = Fraction(100 * p, w) * 100
        whole, rest = divmod(abs(exact), 1)
        hundredths = int(whole) + (1 if rest >= Fraction(1, 2) else 0)
        sign = "-" if exact < 0 and hundredths else ""
        text = f"{hundredths // 100}.{hundredths % 100:02d}".rstrip("0").rstrip(".")
        return f"{sign}{text}%"

    df = spark.createDataFrame(pairs, "p long, w long")
    got = [r[0] for r in df.select(numbers.share_label("p", "w")).collect()]
    assert got == [label(p, w) for p, w in pairs]
