"""Reusable operators on small frames built here, including odd rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from marketlens.functions import normalize_text, parse_number
from marketlens.operators import (
    impute_by_group,
    keep_first,
    ordered_offsets,
    row_positions,
    value_rank,
)


def test_row_positions_match_sorting(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), float(rng.randint(0, 50)), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, x double, id long")
    got = {r["id"]: r["position"] for r in row_positions(df, ["x", "id"], by=["g"]).collect()}
    for g in "ab":
        ordered = sorted((x, i) for gg, x, i in rows if gg == g)
        for pos, (_, i) in enumerate(ordered, 1):
            assert got[i] == pos


def test_ordered_offsets_without_groups(spark):
    rows = [(float(v), v % 3) for v in range(200)]
    df = spark.createDataFrame(rows, "x double, w long")
    got = {r["x"]: r["w_before"] for r in ordered_offsets(df, ["x"], ["w"]).collect()}
    running = 0
    for x, w in rows:
        assert got[x] == running
        running += w


def test_value_rank_shares_lowest_rank(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 3.0), (3, 5.0), (4, 1.0)], "id int, v double")
    got = {r["id"]: r["rank"] for r in value_rank(df, "v").collect()}
    assert got == {4: 1, 2: 2, 1: 3, 3: 3}


def test_impute_null_group_is_its_own_group(spark):
    df = spark.createDataFrame(
        [(1, "a", 2.0), (2, "a", None), (3, None, 3.0), (4, None, None), (5, "b", None)],
        "id int, g string, h double")
    got = {r["id"]: (r["h"], r["imputed"]) for r in impute_by_group(df, "h", ["g"]).collect()}
    assert got == {1: (2.0, False), 2: (2.0, True), 3: (3.0, False), 4: (3.0, True), 5: (2.5, True)}


def test_text_normalisation_and_numbers(spark):
    # Made-up names with case and white-space variants.
    df = spark.createDataFrame([("  Foo\t Bar ", " 7.5"), ("FOO bar", "tbd"), (None, ""), ("Ёлка", "NaN")], "n string, s string")
    rows = df.select(normalize_text("n").alias("n"), parse_number("s").alias("s")).collect()
    assert [tuple(r) for r in rows] == [("foo bar", 7.5), ("foo bar", None), (None, None), ("ёлка", None)]


def test_keep_first_with_null_key(spark):
    df = spark.createDataFrame([(None, 1), (None, 3), ("k", 2)], "k string, v int")
    got = sorted(keep_first(df, ["k"], [F.col("v").desc()]).collect(), key=lambda r: r["v"])
    assert [tuple(r) for r in got] == [("k", 2), (None, 3)]
    assert math.isfinite(3.0)


def test_clean_columns_names_tokens_and_casts(spark):
    # Made-up raw rows with placeholder scores and mixed-case text.
    df = spark.createDataFrame(
        [(" Shooter  Game", "tbd", "7"), ("shooter game", "8.5", "x"), (None, "NaN", None)],
        "`Genre Name` string, userScore string, Year string")
    from marketlens.operators import clean_columns
    out = clean_columns(df, {"user_score": "double", "year": "int"}, text_cols=["genre_name"], null_tokens=["TBD"])
    assert out.columns == ["genre_name", "user_score", "year"]
    assert [tuple(r) for r in out.collect()] == [("shooter game", None, 7), ("shooter game", 8.5, None), (None, None, None)]


def test_band_half_open_and_unknown(spark):
    from marketlens.operators import band
    df = spark.createDataFrame([(0.0,), (0.05,), (0.49,), (2.0,), (None,)], "s double")
    got = [r[0] for r in df.select(band(F.col("s"), [0.05, 0.5, 2.0], ["niche", "minor", "major", "hit"])).collect()]
    assert got == ["niche", "minor", "minor", "hit", "unknown"]


def test_exact_quantiles_match_percentile(spark):
    from marketlens.operators import exact_quantiles
    rng = random.Random(11)
    rows = [(rng.choice("ab"), float(rng.randint(0, 30)) if rng.random() > 0.05 else None) for _ in range(2000)]
    rows += [("c", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    ref = {r["g"]: r for r in df.groupBy("g").agg(F.percentile("v", [0.25, 0.5, 0.99]).alias("p")).collect()}
    # Few and many ranges give the same values.
    for partitions in ("1", "3", "64"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            got = {r["g"]: r for r in exact_quantiles(df, "v", [0.25, 0.5, 0.99], by=["g"], names=["a", "b", "c"]).collect()}
            one = exact_quantiles(df.filter("g = 'a'"), "v", [0.5], names=["m"]).collect()[0]["m"]
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
        assert set(got) == set("abc")
        for g in "abc":
            assert [got[g]["a"], got[g]["b"], got[g]["c"]] == pytest.approx(ref[g]["p"])
        assert one == pytest.approx(ref["a"]["p"][1])


def test_quantiles_of_nothing(spark):
    from marketlens.operators import exact_quantiles
    df = spark.createDataFrame([], "g string, v double")
    assert exact_quantiles(df, "v", [0.5], by=["g"]).collect() == []
    assert [tuple(r) for r in exact_quantiles(df, "v", [0.5]).collect()] == [(None,)]


def test_to_roubles_uses_rate_in_force(spark):
    import datetime as dt

    from marketlens.plans.tickets import to_roubles

    # Made-up rates: Thursday, Friday, then Monday as the last published date.
    fx = spark.createDataFrame(
        [(dt.date(2025, 6, 5), "KZT", 100, 20.0), (dt.date(2025, 6, 6), "KZT", 100, 21.0),
         (dt.date(2025, 6, 9), "KZT", 100, 22.0)],
        "rate_date date, currency string, nominal int, rate double",
    )
    orders = spark.createDataFrame(
        [(1, "kzt", dt.datetime(2025, 6, 4, 23, 0), 100.0),   # before the first rate
         (2, "kzt", dt.datetime(2025, 6, 5, 0, 0), 100.0),    # first day of the first rate
         (3, "kzt", dt.datetime(2025, 6, 8, 12, 0), 100.0),   # Sunday: Friday's rate
         (4, "kzt", dt.datetime(2025, 6, 9, 10, 0), 100.0),   # last rate date
         (5, "KZT", dt.datetime(2025, 7, 1, 10, 0), 100.0),   # after the last rate, upper case
         (6, "rub", dt.datetime(2025, 6, 8, 10, 0), 100.0),
         (7, "usd", dt.datetime(2025, 6, 8, 10, 0), 100.0),   # no rate for this currency
         (8, None, dt.datetime(2025, 6, 8, 10, 0), 100.0)],
        "order_id long, currency_code string, created_dt_msk timestamp_ntz, revenue double",
    )
    got = {r["order_id"]: r["revenue_rub"] for r in to_roubles(orders, fx, cols=("revenue",)).collect()}
    assert got == {1: None, 2: 20.0, 3: 21.0, 4: 22.0, 5: 22.0, 6: 100.0, 7: None, 8: None}


def test_filter_iqr_fences_quantiles_and_nulls(spark):
    from marketlens.operators import filter_iqr

    vals = [float(v) for v in range(1, 21)] + [1000.0]
    rows = [("a", v) for v in vals] + [("a", None), (None, 5.0), (None, 6.0)]
    df = spark.createDataFrame(rows, "g string, x double")

    def percentile(xs, q):
        xs = sorted(xs)
        h = (len(xs) - 1) * q
        lo = int(h)
        return xs[lo] + (h - lo) * (xs[min(lo + 1, len(xs) - 1)] - xs[lo])

    q1, q3 = percentile(vals, 0.25), percentile(vals, 0.75)
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    kept = sorted(r["x"] for r in filter_iqr(df, "x", ["g"]).filter(F.col("g") == "a").collect())
    assert kept == [v for v in sorted(vals) if low <= v <= high]
    assert 1000.0 not in kept
    # The NULL group is its own group and keeps both of its values.
    assert filter_iqr(df, "x", ["g"]).filter(F.col("g").isNull()).count() == 2

    lo, hi = percentile(vals, 0.1), percentile(vals, 0.9)
    between = filter_iqr(df, "x", ["g"], quantiles=(0.1, 0.9), keep_nulls=True).filter(F.col("g") == "a")
    got = [r["x"] for r in between.collect()]
    assert sorted(v for v in got if v is not None) == [v for v in sorted(vals) if lo <= v <= hi]
    assert got.count(None) == 1


def test_grouped_quantiles_match_percentile_with_null_group(spark):
    from marketlens.operators import exact_quantiles, grouped_quantiles

    rng = random.Random(5)
    rows = []
    for _ in range(1500):
        g = rng.choice(["a", "b", None])
        x = float(rng.randint(0, 40)) if rng.random() > 0.1 else None
        y = rng.random() * 100
        rows.append((g, x, y))
    rows += [("only_y", None, 7.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    specs = [("x_med", "x", 0.5), ("x_p90", "x", 0.9), ("y_med", "y", 0.5), ("r_med", F.col("y") / 2, 0.5)]
    ref = {r["g"]: r for r in df.groupBy("g").agg(
        F.percentile("x", 0.5).alias("x_med"), F.percentile("x", 0.9).alias("x_p90"),
        F.percentile("y", 0.5).alias("y_med"), F.percentile(F.col("y") / 2, 0.5).alias("r_med"),
    ).collect()}
    got = {r["g"]: r for r in grouped_quantiles(df, ["g"], specs).collect()}
    assert set(got) == set(ref)
    for g, r in ref.items():
        for name, _, _ in specs:
            assert got[g][name] == pytest.approx(r[name]), (g, name)
    assert got["only_y"]["x_med"] is None

    nulls = exact_quantiles(df, "x", [0.5], by=["g"], names=["m"])
    assert nulls.filter(F.col("g").isNull()).count() == 1


def test_row_positions_with_one_hot_tie(spark):
    # A third of the rows share one value of the first order column.
    rng = random.Random(8)
    rows = [(0.5 if i % 3 == 0 else float(rng.randint(0, 20)), i) for i in range(1500)]
    df = spark.createDataFrame(rows, "x double, id long")
    got = {r["id"]: r["position"] for r in row_positions(df, ["x", "id"]).collect()}
    ordered = sorted(rows)
    assert got == {i: pos for pos, (_, i) in enumerate(ordered, 1)}


def test_keep_best_order_nulls_and_hot_key(spark):
    from marketlens.operators import keep_best

    rows = [("k", 1.0, "b")] * 300 + [("k", 3.0, "z"), ("k", 3.0, "a"), ("k", None, "a"),
                                      (None, 2.0, "x"), (None, 5.0, "y"), ("m", None, "q")]
    df = spark.createDataFrame(rows, "k string, v double, t string")
    got = {r["k"]: (r["v"], r["t"]) for r in keep_best(df, ["k"], [("v", True), ("t", False)]).collect()}
    assert got == {"k": (3.0, "a"), None: (5.0, "y"), "m": (None, "q")}
    asc = {r["k"]: r["v"] for r in keep_best(df, ["k"], [("v", False)]).collect()}
    assert asc == {"k": 1.0, None: 2.0, "m": None}
    with pytest.raises(ValueError):
        keep_best(df, ["k"], [("t", True)])
