"""Properties of jobs without fixed SQL: approximations, shares, assignment,
ingest side outputs and streaming restarts."""

import itertools
import math
import os
import re
import shutil
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens import streaming
from marketlens.plans import experiments, listings, purchases, questions, quality, tickets, venues
from tests.oracle import assert_same, duck, rows_of_spark


def test_approx_daily_buyers_within_bound(spark, sf001):
    got = {r["day"]: r for r in purchases.approx_daily_buyers(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM item_purchases WHERE amount > 0) "
        "SELECT CAST(purchase_ts AS DATE), count(*) || ',' || count(DISTINCT player_id) FROM t GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, text in exact.items():
        n, b = map(int, text.split(","))
        assert got[day]["purchases"] == n
        assert abs(got[day]["buyers"] - b) <= 0.08 * b


def test_more_purchases_make_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(purchases, "TASK_PURCHASES", 1000)
    plan = purchases.player_purchase_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    paid = duck(sf001).execute("SELECT count(*) FROM item_purchases WHERE amount > 0").fetchone()[0]
    assert f", {spark.sparkContext.defaultParallelism + paid // 1000}), REPARTITION_BY_NUM" in plan


def test_pairs_of_items_are_counted_where_they_are_made(spark, sf001):
    plan = purchases.item_cross_buyers(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(task" not in plan and "hashpartitioning(item_code" in plan
    assert not re.search(r"hashpartitioning\(item_code#\d+L?, other_item", plan)


def test_counts_of_pairs_add_up_over_slices_of_players(spark, monkeypatch):
    baskets = [(player, [i for i in range(-5, 25) if (player * 7 + i * i) % 5 < 2]) for player in range(40)]
    expected = Counter(pair for _, items in baskets for pair in itertools.combinations(items, 2))
    monkeypatch.setattr(purchases, "TASK_PAIRS", sum(expected.values()) // 50)
    found = purchases._common_buyers(spark.createDataFrame(baskets, "player_id long, items array<int>"))
    assert "sum(common_buyers" in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.item_code, r.other_item): r.common_buyers for r in found.collect()} == expected


def test_approx_quantiles_rank_bound(spark, sf001):
    rows = duck(sf001).execute(
        "WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM item_purchases WHERE amount > 0) "
        "SELECT item_code, list(amount ORDER BY amount) FROM t GROUP BY 1").fetchall()
    amounts = dict(rows)
    for r in purchases.approx_amount_quantiles(spark, sf001).collect():
        xs = amounts[r["item_code"]]
        n = len(xs)
        assert r["purchases"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")):
            target = math.ceil(q * n)
            lo = np.searchsorted(xs, r[col], "left") + 1
            hi = np.searchsorted(xs, r[col], "right")
            assert r[col] in xs
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= max(1, 0.01 * n)


def test_shares_sum_to_one(spark, odd):
    assert sum(r["order_share"] for r in tickets.event_type_demand(spark, odd).collect()) == pytest.approx(1)
    per_month = tickets.monthly_demand_by_type(spark, odd).groupBy("month").agg(F.sum("share").alias("s"))
    assert all(r["s"] == pytest.approx(1) for r in per_month.collect())
    assert sum(r["share"] for r in venues.venue_category_mix(spark, odd).collect()) == pytest.approx(1)


def test_check_change_effects_sum_to_change(spark, odd):
    rows = tickets.check_change_decomposition(spark, odd).collect()
    total = sum(r["mix_effect"] + r["rate_effect"] for r in rows)
    con = duck(odd)
    c0, c1 = con.execute(tickets.VALID_ORDERS_CTE + """
        SELECT sum(revenue_rub) FILTER (WHERE created_dt_msk < TIMESTAMP '2025-09-01') / count(*) FILTER (WHERE created_dt_msk < TIMESTAMP '2025-09-01'),
               sum(revenue_rub) FILTER (WHERE created_dt_msk >= TIMESTAMP '2025-09-01') / count(*) FILTER (WHERE created_dt_msk >= TIMESTAMP '2025-09-01') FROM v""").fetchone()
    assert total == pytest.approx(c1 - c0)


def test_assignment_is_repeatable_and_balanced(spark, sf001):
    a = {r["user_id"]: r["group_name"] for r in experiments.ab_assign(spark, sf001).collect()}
    b = {r["user_id"]: r["group_name"] for r in experiments.ab_assign(spark, sf001).filter("user_id < '8'").collect()}
    assert all(a[u] == g for u, g in b.items())
    share_a = sum(g == "A" for g in a.values()) / len(a)
    assert 0.4 < share_a < 0.6


def test_ingest_writes_quarantine_and_partitions(spark, odd, scratch):
    out = os.path.join(scratch, "purchases")
    clean = purchases.item_purchases_ingest(spark, odd, out_dir=out)
    assert clean.count() > 0
    assert any(n.startswith("purchase_month=") for n in os.listdir(os.path.join(out, "clean")))
    reasons = {r["reason"] for r in spark.read.parquet(os.path.join(out, "quarantine")).select("reason").distinct().collect()}
    assert "non-positive amount" in reasons
    out = os.path.join(scratch, "listings")
    listings.listings_ingest(spark, odd, out_dir=out)
    counts = {r["reason"]: r["rows"] for r in spark.read.parquet(os.path.join(out, "dropped_counts")).collect()}
    assert sum(counts.values()) == spark.read.parquet(os.path.join(out, "quarantine")).count()


def test_quality_report_counts(spark, odd):
    got = {r["table_name"]: r for r in quality.table_quality_report(spark, odd).collect()}
    con = duck(odd)
    n, d = con.execute("SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM game_releases)) FROM game_releases").fetchone()
    assert (got["game_releases"]["n_rows"], got["game_releases"]["distinct_rows"]) == (n, d)
    assert got["players"]["distinct_first"] == got["players"]["n_rows"]


def test_sql_question_and_export(spark, odd, scratch):
    q = questions.sql_question(spark, odd, args={"min_level": 10**9})
    assert q.count() == 0
    assert questions.sql_question(spark, odd).agg(F.sum("players")).collect()[0][0] == duck(odd).execute("SELECT count(*) FROM players").fetchone()[0]
    out = questions.report_export(spark, odd, out_dir=os.path.join(scratch, "export"))
    assert out.agg(F.sum("orders")).collect()[0][0] == tickets.valid_orders(spark, odd).count()


def test_order_stream_restart_counts_once(spark, odd, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    shutil.copy(os.path.join(odd, "ticket_orders.parquet"), os.path.join(feed, "part-0.parquet"))
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    first = rows_of_spark(streaming.ticket_orders_stream_daily(spark, odd, feed=feed, checkpoint_dir=ck, out_dir=out))
    # The same orders arrive again in a later file: nothing may be counted twice.
    shutil.copy(os.path.join(odd, "ticket_orders.parquet"), os.path.join(feed, "part-1.parquet"))
    second = streaming.ticket_orders_stream_daily(spark, odd, feed=feed, checkpoint_dir=ck, out_dir=out)
    v = tickets.valid_orders(spark, odd)
    batch = v.groupBy(F.to_date("created_dt_msk").alias("day"), "event_type_main").agg(
        F.count(F.lit(1)), F.sum("tickets_count").cast("long"), F.sum("revenue_rub"))
    assert_same(rows_of_spark(second), rows_of_spark(batch))
    assert_same(first, rows_of_spark(batch))


def test_continuous_streams_publish_while_running(spark, odd, scratch):
    often = {"processingTime": "1 second"}
    place = lambda name: os.path.join(scratch, name)
    queries = [
        streaming.start_daily_orders(spark, odd, place("ck_daily"), place("daily"), trigger=often),
        *streaming.start_funnel(spark, odd, place("ck_funnel"), place("funnel"), trigger=often)]
    try:
        for query in queries:
            query.processAllAvailable()
        assert all(query.isActive for query in queries)
        daily = rows_of_spark(streaming.latest_daily_orders(spark, place("daily")))
        funnel = rows_of_spark(streaming.latest_funnel(spark, odd, place("funnel")))
    finally:
        for query in queries:
            query.stop()
    assert_same(daily, rows_of_spark(streaming.ticket_orders_stream_daily(spark, odd)))
    assert_same(funnel, rows_of_spark(streaming.ab_events_stream_funnel(spark, odd)))


def test_window_report_covers_all_participant_events(spark, odd, scratch):
    experiments.ab_user_metrics(spark, odd, out_dir=scratch)
    r = spark.read.parquet(os.path.join(scratch, "window_report")).first()
    want = duck(odd).execute(experiments.MAIN_TEST_UNITS_CTE + """
        SELECT (SELECT count(*) FROM ce), count(*) FILTER (WHERE event_dt >= first_date + INTERVAL 14 DAY),
               count(*) FILTER (WHERE event_dt < first_date) FROM e JOIN p USING (user_id)""").fetchone()
    assert tuple(r) == want


def test_event_stream_funnel_restart(spark, odd, scratch):
    feed = os.path.join(scratch, "events")
    os.makedirs(feed)
    shutil.copy(os.path.join(odd, "ab_events.parquet"), os.path.join(feed, "part-0.parquet"))
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    streaming.ab_events_stream_funnel(spark, odd, feed=feed, checkpoint_dir=ck, out_dir=out)
    shutil.copy(os.path.join(odd, "ab_events.parquet"), os.path.join(feed, "part-1.parquet"))
    got = streaming.ab_events_stream_funnel(spark, odd, feed=feed, checkpoint_dir=ck, out_dir=out)
    e = experiments.counted_events(spark, odd).filter(F.col("event_name").isin(*experiments.FUNNEL))
    batch = e.groupBy("group_name", "event_name").agg(F.count_distinct("user_id"), F.count(F.lit(1)))
    assert_same(rows_of_spark(got), rows_of_spark(batch))
