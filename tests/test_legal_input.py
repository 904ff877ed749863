"""Rows that the raw tables may hold, though the usual data has none of them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import contingency_chi2, mann_whitney
from marketlens.plans import experiments, purchases, tickets, venues
from marketlens.sources import run_sql


@pytest.fixture()
def changed(spark, odd, scratch):
    """A copy of the named tables with the given changes."""

    def write(**changes):
        for name, change in changes.items():
            change(spark.read.parquet(f"{odd}/{name}.parquet")).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def test_address_without_comma(spark, changed):
    src = changed(venues=lambda df: df.withColumn("address", F.lit("Main square")))
    out = venues.venues_ingest(spark, src)
    assert out.count() == out.filter("street IS NULL").count() > 0


def test_ingest_without_any_clean_row(spark, changed):
    same = lambda df: df
    src = changed(ticket_orders=lambda df: df.filter("false"), shows=same, fx_rates=same)
    assert tickets.ticket_orders_ingest(spark, src).count() == 0


def test_first_order_without_rate_has_no_band(spark, changed):
    same = lambda df: df
    src = changed(ticket_orders=lambda df: df.withColumn("currency_code", F.lit("kzt")), shows=same,
                  fx_rates=lambda df: df.withColumn("rate_date", F.lit(dt.date(2025, 8, 1))))
    bands = [r.band for r in tickets.return_rate_by_first_check(spark, src).collect()]
    assert None not in bands


def test_common_buyers_of_odd_purchases(spark, scratch):
    # Made up: transaction, player, item, amount. Bought twice, delivered twice, for nothing, without a player or an item.
    rows = [(1, 1, 5, 1.0), (2, 1, 5, 1.0), (3, 1, -7, 1.0), (3, 1, -7, 1.0), (4, 1, 9, 0.0), (5, None, 5, 1.0), (6, None, 9, 1.0),
            (7, 2, None, 1.0), (8, 2, 5, 1.0), (9, 3, 9, None), (10, 3, 5, 1.0)]

    def found(rows, name):
        table = spark.createDataFrame(rows, "transaction_id long, player_id long, item_code int, amount double")
        table.selectExpr("*", "TIMESTAMP_NTZ '2025-01-01' AS purchase_ts", "'' AS seller_id").write.parquet(f"{scratch}/{name}/item_purchases.parquet")
        return sorted(map(tuple, purchases.item_cross_buyers(spark, f"{scratch}/{name}").collect()))

    assert found(rows, "odd") == [(-7, 5, 1, 1, 1.0), (5, -7, 3, 1, 1 / 3)]
    assert found([], "empty") == []


def test_null_is_a_category(spark):
    rows = [("x", "a"), ("x", None), (None, "a"), (None, None), ("y", "a")]
    r = contingency_chi2(spark.createDataFrame(rows, "r string, c string"), "r", "c").collect()[0]
    assert (r.n, r.n_rows, r.n_cols) == (5, 3, 2)


def test_experiment_without_treatment_group(spark, changed):
    src = changed(ab_participants=lambda df: df.filter("group_name = 'A'"), ab_events=lambda df: df)
    steps = experiments.ab_conversion_ztest(spark, src).collect()
    assert steps and all(r.p_value is None for r in steps)
    assert {r.verdict for r in experiments.ab_evaluate(spark, src).collect()} == {"invalid"}
    segments = experiments.ab_segment_effects(spark, src).collect()
    assert segments and all(r.p_value is None for r in segments)


def test_rank_test_leaves_missing_values_out(spark):
    rows = [("x", 1.0), ("x", None), ("x", 3.0), ("y", None), ("y", 2.0), ("y", None)]
    r = mann_whitney(spark.createDataFrame(rows, "s string, v double"), "s", "v", "x", "y", medians=True).collect()[0]
    assert (r.n_x, r.n_y, r.u, r.median_x, r.median_y) == (2, 1, 1.0, 2.0, 2.0)
    alone = mann_whitney(spark.createDataFrame(rows[:1], "s string, v double"), "s", "v", "x", "y").collect()[0]
    assert (alone.n_x, alone.n_y, alone.z, alone.p_value) == (1, 0, None, None)


def test_sql_question_leaves_views_alone(spark):
    spark.range(3).createOrReplaceTempView("mine")
    for _ in range(2):
        assert run_sql(spark, "SELECT count(*) FROM mine, other", {"mine": spark.range(5), "other": spark.range(2)}).first()[0] == 10
    assert spark.table("mine").count() == 3 and not spark.catalog.tableExists("other")
    spark.catalog.dropTempView("mine")
