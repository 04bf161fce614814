"""Operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starlayer.operators.joins import left_join_on
from starlayer.operators.merge import replace_groups
from starlayer.operators.ranking import global_sequence, latest_per_key, rebuild_validity


def test_global_sequence_equals_row_number(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, 1, 2, 3, 4]), rng.choice(["a", "b", None]), rng.randint(0, 50)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k int, s string, v int").repartition(5)
    got = global_sequence(df, ["k", "s"], "n", running={"run": "v"})
    brute = df.withColumn("n", F.row_number().over(Window.orderBy(
        F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first(), F.col("v").asc_nulls_first())))
    brute = brute.withColumn("run", F.sum("v").over(Window.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)))
    got_rows = got.select("k", "s", "v", "n", "run").orderBy("n").collect()
    brute_rows = brute.select("k", "s", "v", "n", "run").orderBy("n").collect()
    assert [tuple(r) for r in got_rows] == [tuple(r) for r in brute_rows]
    assert [r["n"] for r in got_rows] == list(range(1, 401))


def test_global_sequence_same_at_any_partition_count(spark):
    df = spark.range(0, 300).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    a = global_sequence(df.repartition(1), ["k"], "n").orderBy("n").collect()
    b = global_sequence(df.repartition(13), ["k"], "n").orderBy("n").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_latest_per_key(spark):
    import datetime as dt
    d = dt.date
    df = spark.createDataFrame([(1, d(2020, 1, 1), "old"), (1, d(2021, 1, 1), "new"), (1, None, "undated"),
                                (2, None, "only"), (None, d(2022, 1, 1), "nokey")], "k int, d date, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], "d").collect()}
    assert got == {1: "new", 2: "only", None: "nokey"}


def test_rebuild_validity(spark):
    import datetime as dt
    d = dt.date
    df = spark.createDataFrame([("A", d(2020, 7, 1), None), ("A", d(2021, 7, 1), d(2000, 1, 1)),
                                ("B", d(2019, 7, 1), d(2030, 1, 1))], "k string, s date, e date")
    got = sorted(tuple(r) for r in rebuild_validity(df, "k", "s", "e").collect())
    assert got == [("A", d(2020, 7, 1), d(2021, 6, 30)), ("A", d(2021, 7, 1), None),
                   ("B", d(2019, 7, 1), None)]


def test_left_join_keeps_unmatched_and_repeats_multiple_matches(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (None, "c")], "k int, l string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "rk int, r string")
    got = sorted((r["l"], r["r"]) for r in left_join_on(left, right, F.col("k"), F.col("rk")).collect())
    assert got == sorted([("a", "x"), ("a", "y"), ("b", None), ("c", None), ("c", None)])


def test_replace_groups(spark):
    existing = spark.createDataFrame([("O1", 1), ("O1", 2), ("O2", 3), (None, 4)], "o string, v int")
    batch = spark.createDataFrame([("O1", 9), (None, 5), ("O3", 6)], "o string, v int")
    got = sorted((r["o"] or "", r["v"]) for r in replace_groups(existing, batch, "o").collect())
    assert got == [("", 4), ("", 5), ("O1", 9), ("O2", 3), ("O3", 6)]


def test_as_of_join_matches_the_version_valid_at_each_time(spark):
    import datetime as dt
    from starlayer.operators.joins import as_of_join
    d = dt.date
    versions = [("P", 1, d(2020, 1, 1), d(2021, 1, 1)), ("P", 2, d(2021, 1, 1), None),
                ("Q", 3, d(2020, 6, 1), None), (None, 4, d(2000, 1, 1), None)]
    lines = [("P", d(2019, 12, 31)), ("P", d(2020, 1, 1)), ("P", d(2020, 12, 31)), ("P", d(2021, 1, 1)),
             ("p ", d(2030, 1, 1)), ("Q", d(2020, 5, 31)), (None, d(2020, 7, 1)), ("R", d(2020, 7, 1))]
    right = spark.createDataFrame(versions, "k string, v int, vf date, vu date")
    left = spark.createDataFrame(lines, "lk string, t date")
    got = sorted((r["lk"] or "", r["t"], r["v"]) for r in as_of_join(
        left, right, F.upper(F.rtrim("lk")), F.col("k"), F.col("t"), "vf", "vu").collect())

    def brute(key, t):
        hits = [v for k, v, vf, vu in versions
                if key is not None and k == key.rstrip(" ").upper() and vf <= t and (vu is None or t < vu)]
        return hits[0] if hits else None

    assert got == sorted((k or "", t, brute(k, t)) for k, t in lines)


def test_window_comparisons_hand_computed(spark):
    from starlayer.operators.windows import (compare_to_average, compare_to_previous, running_average,
                                             running_total, share_of_total)
    # Monthly mean prices 1 (January: prices 1 and 2, truncated) and 4 (February).
    monthly = spark.createDataFrame([(2020, 1, 1, 10), (2020, 2, 4, 5), (2021, 1, 7, 3)], "y int, m int, p long, s long")
    out = running_average(running_total(monthly, ["y"], "m", "s", "run"), ["y"], "m", "p", "avg")
    assert sorted((r["y"], r["m"], r["run"], r["avg"]) for r in out.collect()) == \
        [(2020, 1, 10, 1), (2020, 2, 15, 2), (2021, 1, 3, 7)]
    yearly = spark.createDataFrame([("A", 2010, 10), ("A", 2011, 11), ("B", 2010, 10), ("B", 2013, 5)],
                                   "k string, y int, v long")
    avg = compare_to_average(yearly, ["k"], "v", "mean", "diff", "label")
    assert sorted((r["k"], r["y"], r["mean"], r["label"]) for r in avg.collect()) == \
        [("A", 2010, 10, "Avg"), ("A", 2011, 10, "Above Avg"), ("B", 2010, 7, "Above Avg"), ("B", 2013, 7, "Below Avg")]
    prev = compare_to_previous(yearly, ["k"], "y", "v", "pv", "d", "label")
    assert sorted((r["k"], r["y"], r["pv"], r["label"]) for r in prev.collect()) == \
        [("A", 2010, None, "No Change"), ("A", 2011, 10, "Increase"), ("B", 2010, None, "No Change"),
         ("B", 2013, 10, "Decrease")]
    shares = share_of_total(spark.createDataFrame([("x", 1), ("y", 3)], "g string, v long"), "v", "pct", "all")
    assert sorted(tuple(r) for r in shares.collect()) == [("x", 1, 4, "25%"), ("y", 3, 4, "75%")]


def test_next_in_key_keeps_every_row_of_a_dominant_key_and_of_no_key(spark):
    import random
    from starlayer.operators.ranking import next_in_key
    rng = random.Random(3)
    # Made-up rows: one key holds most rows, a few have no key, and many tie or repeat.
    rows = [(rng.choice(["hot"] * 30 + ["a", "b", None]), rng.choice([None, *range(30)]), rng.randint(0, 5)) for _ in range(600)]
    assert any(k is None for k, _, _ in rows)
    got = [tuple(r) for r in next_in_key(spark.createDataFrame(rows, "k string, t int, v int").repartition(4), "k", "t", "nt").collect()]
    expected = []
    order = lambda r: tuple((x is not None, x or 0) for x in r[1:])
    for key in {k for k, _, _ in rows}:
        own = sorted((r for r in rows if r[0] == key), key=order)
        expected += [(*r, n) for r, n in zip(own, [r[1] for r in own[1:]] + [None])]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_csv_timestamps_load_with_and_without_time(spark, tmp_path):
    from starlayer.sources.extracts import read_extract
    # Made-up product lines in the format that the source system exports.
    lines = ["prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
             "1,AC-HE-HL-1,Helmet,12,S ,2011-07-01,2012-06-30", "2,AC-HE-HL-1,Helmet,,S ,2012-07-01 00:00:00,"]
    good = tmp_path / "good.csv"
    good.write_text("\n".join(lines) + "\n")
    rows = read_extract(spark, str(good), "crm_prd_info").orderBy("prd_id").collect()
    assert [str(r["prd_start_dt"]) for r in rows] == ["2011-07-01 00:00:00", "2012-07-01 00:00:00"]
    assert rows[1]["prd_end_dt"] is None
    broken = tmp_path / "broken.csv"
    broken.write_text("\n".join([lines[0], "1,AC-HE-HL-1,Helmet,12,S ,2011-13-41,"]) + "\n")
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        read_extract(spark, str(broken), "crm_prd_info").collect()
