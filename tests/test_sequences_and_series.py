"""Forecasts, repeated looks, segments, purchase sequences and table updates against direct computations."""

import datetime as dt
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.functions import look_boundaries
from marketlens.operators import frequent_sequences, segmented, sequences, weekly_forecast
from marketlens.plans import experiments, purchases, tickets
from marketlens.session import materialize
from marketlens.sources import merge_rows, read_versions
from tests.oracle import duck

START = dt.date(2025, 10, 1)


def test_forecast_continues_pattern_and_growth(spark):
    pattern = [20, 5, 0, 8, 30, 41, 12]

    def value(t, growth):
        return 60 + pattern[t % 7] + growth * (t // 7)

    rows = [(s, START + dt.timedelta(t), float(value(t, g)) if t < 0 else 1e9) for s, g in (("up", 3), (None, -2)) for t in range(-112, 5)]
    rows += [("rare", START - dt.timedelta(3), 7.0)]
    out = weekly_forecast(spark.createDataFrame(rows, "s string, day date, n double"), "s", "day", "n", START, 28).collect()
    got = {(r.s, (r.day - START).days): r.forecast for r in out}
    assert len(out) == 3 * 28
    for t in range(28):
        assert got["up", t] == pytest.approx(value(t, 3)) and got[None, t] == pytest.approx(value(t, -2))
        assert 0 <= got["rare", t] < 2


def test_event_demand_forecast(spark, sf001):
    rows = tickets.event_demand_forecast(spark, sf001).collect()
    daily = dict(duck(sf001).execute("""
        SELECT event_type_main || CAST(created_dt_msk AS DATE), count(DISTINCT order_id) FROM ticket_orders JOIN shows USING (event_id)
        WHERE revenue >= 0 GROUP BY 1""").fetchall())
    for r in rows:
        assert r.orders == daily.get(f"{r.event_type_main}{r.day}", 0)
        same = START - dt.timedelta(7 - (r.day - START).days % 7)
        assert r.last_week == daily.get(f"{r.event_type_main}{same}", 0)
    assert sum((r.orders - r.forecast) ** 2 for r in rows) < sum((r.orders - r.last_week) ** 2 for r in rows)


def test_looks_keep_the_error_rate():
    assert look_boundaries([7]) == pytest.approx([1.959964], abs=1e-5)
    seen = np.cumsum([1, 40, 300, 5, 80, 500, 200])
    limits = look_boundaries(seen)
    steps = np.random.default_rng(6).normal(size=(300_000, len(seen))) * np.sqrt(np.diff(seen, prepend=0))
    crossed = np.maximum.accumulate(np.abs(steps.cumsum(1)) / np.sqrt(seen) >= limits, axis=1).mean(0)
    assert crossed == pytest.approx(0.05 * seen / seen[-1], abs=0.0015)


def test_ab_daily_looks(spark, sf001):
    units = experiments.unit_table(spark, sf001).collect()
    rows = sorted(experiments.ab_daily_looks(spark, sf001).collect())
    assert [r.look_date for r in rows] == sorted({u.first_date + dt.timedelta(14) for u in units})
    decided = "continue"
    for r in rows:
        a, b = ([u.converted for u in units if u.group_name == g and u.first_date + dt.timedelta(14) <= r.look_date] for g in "AB")
        p = sum(a + b) / len(a + b)
        z = (np.mean(b) - np.mean(a)) / math.sqrt(p * (1 - p) * (1 / len(a) + 1 / len(b)))
        assert (r.participants, r.rate_a, r.rate_b, r.z) == pytest.approx((len(a + b), np.mean(a), np.mean(b), z))
        if decided == "continue" and abs(z) >= r.boundary:
            decided = "better" if z > 0 else "worse"
        assert r.decision == decided


def test_segments_find_planted_groups(spark):
    rng = np.random.default_rng(8)
    centres = [(0, 0, 0), (9, 0, 2), (0, 9, 4), (9, 9, 6)]
    rows = [(i, i % 4, *(float(x) for x in rng.normal(centres[i % 4], 0.5))) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, planted int, x double, y double, z double")
    traits = [F.col("x") + F.col("y") / 100, F.col("y"), F.col("z")]
    found = {r.id: r.segment for r in segmented(df, traits, 4).collect()}
    assert {(r[1], found[r[0]]) for r in rows} == {(3, 1), (1, 2), (2, 3), (0, 4)}
    again = segmented(df.orderBy(F.rand(3)).repartition(7), traits, 4)
    assert {r.id: r.segment for r in again.collect()} == found


def test_few_different_rows_make_few_segments(spark):
    df = spark.createDataFrame([(1.0, 5.0)] * 3 + [(2.0, 5.0)], "x double, same double")
    rows = segmented(df, [F.col("x"), F.col("same")], 4).distinct().collect()
    assert {(r.x, r.segment) for r in rows} == {(2.0, 1), (1.0, 2)}
    assert segmented(df.filter("false"), [F.col("x")], 4).count() == 0


def test_player_segments_are_nearly_the_best(spark, sf001):
    rows = purchases.player_segments(spark, sf001).collect()
    x = np.array([(math.log(r.purchases), math.log(r.median_amount), math.log1p(r.idle_days)) for r in rows])
    x /= x.std(0)

    def inertia(own):
        return sum(((x[own == s] - x[own == s].mean(0)) ** 2).sum() for s in set(own))

    rng, best = np.random.default_rng(0), math.inf
    for _ in range(100):
        c = x[rng.choice(len(x), 4, replace=False)]
        for _ in range(50):
            own = ((x[:, None] - c) ** 2).sum(2).argmin(1)
            c = np.array([x[own == s].mean(0) if (own == s).any() else c[s] for s in range(4)])
        best = min(best, inertia(own))
    segment = np.array([r.segment for r in rows])
    assert inertia(segment) <= 1.02 * best
    means = [x[segment == s, 0].mean() for s in (1, 2, 3, 4)]
    assert means == sorted(means, reverse=True)


def enumerated(events, gap, least):
    """Sequence -> buyers, by following every chain of every player."""
    counts = Counter()
    for player in {p for p, *_ in events}:
        own = sorted({(t, i) for p, i, t in events if p == player})
        seen, chains = set(), {}
        for t, i in own:
            chains.setdefault((i,), set()).add(t)
        while chains:
            longer = {}
            for items, ends in chains.items():
                seen.add(items)
                for t, i in own:
                    if any(0 < t - end <= gap for end in ends):
                        longer.setdefault((*items, i), set()).add(t)
            chains = longer
        counts.update(seen)
    return {s: n for s, n in counts.items() if n >= least and len(s) > 1}


def test_sequences_equal_enumeration(spark):
    rng = random.Random(9)
    events = [(p, rng.choice([1, 1, 1, 2]), rng.randrange(14)) for p in range(25) for _ in range(rng.randrange(3, 9))]
    start = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([(p, i, start + dt.timedelta(hours=t)) for p, i, t in events], "p int, i int, t timestamp_ntz")
    out = frequent_sequences(df.repartition(3), "p", "i", "t", 3 * 3600, 3, 0.2).collect()
    assert {tuple(r["items"]): r.actors for r in out} == enumerated(events, 3, 5)
    assert all(r.share == r.actors / 25 for r in out) and max(len(r["items"]) for r in out) > 2


def test_sequences_of_long_histories_in_small_pieces(spark, monkeypatch):
    rng = random.Random(4)
    events = [(p, rng.choice([1, 1, None]), t) for p in range(12) for t in range(0, 60, 3) if rng.random() < 0.6]
    start = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([(p, i, start + dt.timedelta(hours=t)) for p, i, t in events], "p int, i int, t timestamp_ntz")
    monkeypatch.setattr(sequences, "BLOCK_ROWS", 4)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "3")
    try:
        out = frequent_sequences(df, "p", "i", "t", 4 * 3600, 3, 0.2).collect()
    finally:
        spark.conf.set(batch, before)
    numbered = [(p, i or 0, t) for p, i, t in events]
    assert {tuple(i or 0 for i in r["items"]): r.actors for r in out} == enumerated(numbered, 4, 3)


def test_sequences_store_no_more_rows_than_events(spark, monkeypatch):
    kept = []

    def noted(table):
        table = materialize(table)
        kept.append(table.count())
        return table

    monkeypatch.setattr(sequences, "materialize", noted)
    rng, start = random.Random(2), dt.datetime(2025, 1, 1)
    rows = [(p, i, start + dt.timedelta(minutes=t)) for p in range(12) for t, i in enumerate([0, *rng.sample(range(1, 20), 19), 20])]
    out = frequent_sequences(spark.createDataFrame(rows, "p int, i int, t timestamp_ntz"), "p", "i", "t", 3600, 12, 0.5).collect()
    assert ([0, 20], 12) in [(r["items"], r.actors) for r in out]
    assert max(kept) <= len(rows)


def files(folder):
    return {str(f): f.stat().st_mtime_ns for f in Path(folder).rglob("*.parquet")}


def test_updates_rewrite_only_what_they_touch(spark, scratch):
    path, schema = f"{scratch}/table", "id int, month string, v int"
    merge_rows(spark.createDataFrame([(i, m, 1) for i, m in enumerate(["1", "1", "02", None])], schema), path, ["id"], "month")
    before = files(path)
    late = spark.createDataFrame([(1, "1", 5), (1, "1", 5), (9, "3", 5), (3, None, 5)], schema)
    expected = [(0, "1", 1), (1, "1", 5), (2, "02", 1), (3, None, 5), (9, "3", 5)]
    for _ in range(2):
        merge_rows(late, path, ["id"], "month")
        assert sorted(map(tuple, read_versions(spark, path, late.schema).select("id", "month", "v").collect())) == expected
    now = files(path)
    assert before.items() <= now.items()
    assert not any("month=02" in f for f in now.keys() - before.keys())
    with pytest.raises(FileNotFoundError):
        read_versions(spark, f"{scratch}/none")
    merge_rows(late.filter("false"), f"{scratch}/empty", ["id"], "month")
    assert read_versions(spark, f"{scratch}/empty", late.schema).count() == 0
