"""Comparable rows against all pairs, and return chances against plain counting and held-out orders."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.operators import comparables, nearest_before
from marketlens.plans import tickets


def by_all_pairs(rows, days, k):
    out = {}
    for i, g, x, d, _ in rows:
        near = sorted((round(abs(x - y), 2), (d - e).days, j, c) for j, h, y, e, c in rows if j != i and h == g and 0 <= (d - e).days <= days)
        out |= {(i, n + 1): (j, gap, c) for n, (gap, _, j, c) in enumerate(near[:k])}
    return out


def test_nearest_before_equals_all_pairs(spark):
    rng = random.Random(4)
    day = dt.date(2020, 1, 1)
    rows = [(i, rng.choice(["a", "a", None]), rng.randrange(3000, 9000) / 100, day + dt.timedelta(rng.randrange(60))) for i in range(250)]
    rows += [(300 + i, "a", 50.0, day) for i in range(20)]  # many alike on one day
    rows += [(400 + i, "a", 50.0 + i % 3 / 100, day + dt.timedelta(i)) for i in range(20)]
    rows += [(500, "alone", 40.0, day), (501, "two", 1.0, day), (502, "two", 90_000.0, day + dt.timedelta(10)), (503, "two", 7.0, day + dt.timedelta(11))]
    rows = [(*r, r[0] / 2) for r in rows]
    df = spark.createDataFrame(rows, "id int, kind string, x double, day date, price double")
    odd = spark.createDataFrame([(900, "a", None, day, 1.0), (901, "a", float("nan"), day, 1.0), (902, "a", 50.0, None, 1.0)], df.schema)
    out = nearest_before(df.union(odd).repartition(5), "id", "x", "day", ["kind"], "price", 10, 3).collect()
    assert {(r.id, r.place): (r.other, r.gap, r.price) for r in out} == by_all_pairs(rows, 10, 3)
    assert len(out) == len({(r.id, r.place) for r in out})


def test_gaps_that_round_to_none(spark):
    day = dt.date(2020, 1, 1)
    rows = [(i, "a", 50.001 + (i % 4) / 1000, day + dt.timedelta(i // 12), float(i)) for i in range(40)]
    out = nearest_before(spark.createDataFrame(rows, "id int, kind string, x double, day date, price double"), "id", "x", "day", ["kind"], "price", 10, 2)
    assert {(r.id, r.place): (r.other, r.gap, r.price) for r in out.collect()} == by_all_pairs(rows, 10, 2)


def test_spots_are_dealt_among_tasks(spark):
    offers = spark.createDataFrame([(1, 50.0, 9, 1, 2.0)], "_group int, _x double, _day int, _other int, _carry double")
    plan = comparables._search(offers.select("_group", "_x", "_day"), offers, 0.02, 10, 3, 7)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan and plan.count(", 7), REPARTITION_BY_NUM") == 2


def test_nothing_to_compare(spark):
    df = spark.createDataFrame([], "id int, kind string, x double, day date, price double")
    assert nearest_before(df, "id", "x", "day", ["kind"], "price").count() == 0


def test_return_chances_equal_counting(spark, sf001):
    start = dt.date(2025, 10, 1)
    orders = tickets.valid_orders(spark, sf001, roubles=False).select("user_id", "created_dt_msk")
    ages = defaultdict(list)
    for user, at in orders.collect():
        ages[user].append((start - at.date()).days)

    def level(own, since):
        return (sum(since < a <= since + 90 for a in own) + 1).bit_length()

    learned = [(level(own, 30), any(0 < a <= 30 for a in own)) for own in ages.values() if max(own) > 30]
    share = (sum(came for _, came in learned) + 0.5) / (len(learned) + 1)
    n, hits = Counter(g for g, _ in learned), Counter(g for g, came in learned if came)
    got = {r.user_id: r for r in tickets.buyer_return_scores(spark, sf001).collect()}
    assert got.keys() == {u for u, own in ages.items() if max(own) > 0}
    for user, r in got.items():
        own, g = ages[user], level(ages[user], 0)
        assert (r.orders, r.returned) == (sum(a > 0 for a in own), any(-30 < a <= 0 for a in own))
        assert r.return_chance == pytest.approx((hits[g] + 5 * share) / (n[g] + 5))
    # Better than giving everyone the share that returned, by at least a tenth.
    mean = sum(r.returned for r in got.values()) / len(got)
    assert sum((r.return_chance - r.returned) ** 2 for r in got.values()) < 0.9 * len(got) * mean * (1 - mean)
    earlier = tickets.return_chances(orders.filter(F.col("created_dt_msk") < F.lit(start)), start).collect()
    assert {r.user_id: r.return_chance for r in earlier} == {u: r.return_chance for u, r in got.items()}


def test_return_chances_without_a_past(spark):
    day = dt.datetime(2025, 9, 20)
    df = spark.createDataFrame([("a", day), ("b", dt.datetime(2025, 10, 2))], "user_id string, created_dt_msk timestamp_ntz")
    assert [tuple(r) for r in tickets.return_chances(df, dt.date(2025, 10, 1)).collect()] == [("a", 1, False, 0.5)]
