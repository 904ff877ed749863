"""Keep daily ticket demand and the experiment funnel current from feeds.

Both jobs read a folder (or glob) of Parquet files as an unbounded stream,
join static dimension tables, and keep their counts in Spark's state store,
so a restart from the checkpoint resumes exactly where it stopped: offsets
and state are committed together.

Repeated rows may arrive at any time, however late, so deduplication keeps
every key seen (no watermark). The recommended session keeps that state in
the RocksDB state store provider, on executor disks rather than in the JVM
heap, spread over the shuffle partitions.

Each trigger writes the complete, small result (days x event types; groups x
funnel steps) to a folder of its own and then adds a line to the list of
finished versions. Readers take the last one on that list, so they never see
half a result. Earlier versions stay for comparison; nothing is overwritten.

``start_*`` functions return running queries for any trigger, ``latest_*``
functions read the current result, and the two jobs do both for what the
feed holds now.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.plans.experiments import FUNNEL, MAIN_TEST, in_window, participants
from marketlens.plans.tickets import SHOW_COLUMNS, to_roubles
from marketlens.session import new_output_dir
from marketlens.sources import RAW_SCHEMAS, read_raw


def _feed(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.readStream.schema(RAW_SCHEMAS[table]).parquet(path)


def _version_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        version = uuid.uuid4().hex
        batch.write.parquet(f"{out_dir}/versions/{version}")
        done = batch.sparkSession.range(batch_id, batch_id + 1, 1, 1)
        done.select(F.col("id").alias("batch"), F.lit(version).alias("version")).write.mode("append").parquet(f"{out_dir}/finished")

    return write


def _latest(spark: SparkSession, out_dir: str) -> DataFrame:
    finished = spark.read.schema("batch long, version string").parquet(f"{out_dir}/finished")
    return spark.read.parquet(f"{out_dir}/versions/{finished.agg(F.max_by('version', 'batch')).first()[0]}")


def _start(df: DataFrame, checkpoint: str, out_dir: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_version_writer(out_dir))
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def daily_orders_stream(orders: DataFrame, shows: DataFrame, fx: DataFrame) -> DataFrame:
    """Streaming plan: valid orders once per id, per day and event type."""
    valid = (
        orders.filter(F.col("revenue") >= 0)  # copies are identical; rejected ids need no state
        .dropDuplicates(["order_id"])
        .join(shows.select("event_id", *SHOW_COLUMNS), "event_id")
    )
    rub = to_roubles(valid, fx, cols=("revenue",))
    return rub.groupBy(F.to_date("created_dt_msk").alias("day"), "event_type_main").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("tickets_count").cast("long").alias("tickets"),
        F.sum("revenue_rub").alias("revenue_rub"),
    )


def start_daily_orders(
    spark: SparkSession, src_dir: str, checkpoint_dir: str, out_dir: str, feed: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Start counting orders per day and event type; returns the running query.

    ``feed`` defaults to the order table of ``src_dir``. ``trigger`` holds the
    arguments of ``DataStreamWriter.trigger``; by default the query ends once
    it has read what the feed holds now.
    """
    feed = feed or f"{src_dir.rstrip('/')}/ticket_orders*.parquet"
    plan = daily_orders_stream(
        _feed(spark, feed, "ticket_orders"), read_raw(spark, src_dir, "shows"), read_raw(spark, src_dir, "fx_rates")
    )
    return _start(plan, checkpoint_dir, out_dir, trigger)


def latest_daily_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last finished result of ``start_daily_orders``."""
    return _latest(spark, out_dir).select("day", "event_type_main", "orders", "tickets", "revenue_rub")


def ticket_orders_stream_daily(
    spark: SparkSession, src_dir: str, feed: str | None = None, checkpoint_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Daily orders, tickets and revenue in roubles per event type, brought
    up to date with the order feed."""
    base = new_output_dir(spark, "ticket_orders_stream_daily")
    out_dir = out_dir or f"{base}/daily"
    start_daily_orders(spark, src_dir, checkpoint_dir or f"{base}/checkpoint", out_dir, feed).awaitTermination()
    return latest_daily_orders(spark, out_dir)


def funnel_streams(events: DataFrame, units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Streaming plans of the funnel: (event counts, user counts) per group
    and step, over participants' events inside their window."""
    counted = (
        events.filter(F.col("event_name").isin(*FUNNEL))
        .dropDuplicates(["user_id", "event_dt", "event_name", "details"])
        .join(units, "user_id")
        .filter(in_window(F.col("event_dt"), F.col("first_date")))
    )
    event_counts = counted.groupBy("group_name", "event_name").agg(F.count(F.lit(1)).alias("events"))
    user_counts = (
        counted.dropDuplicates(["user_id", "event_name"])
        .groupBy("group_name", "event_name")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    return event_counts, user_counts


def start_funnel(
    spark: SparkSession, src_dir: str, checkpoint_dir: str, out_dir: str, feed: str | None = None,
    trigger: dict | None = None, test: str = MAIN_TEST,
) -> list[StreamingQuery]:
    """Start counting events and users per group and funnel step; returns
    both running queries. ``feed`` and ``trigger`` as in :func:`start_daily_orders`."""
    feed = feed or f"{src_dir.rstrip('/')}/ab_events*.parquet"
    units = participants(spark, src_dir, test).select("user_id", "group_name", "first_date")
    plans = zip(("events", "users"), funnel_streams(_feed(spark, feed, "ab_events"), units))
    return [_start(plan, f"{checkpoint_dir}/{name}", f"{out_dir}/{name}", trigger) for name, plan in plans]


def latest_funnel(spark: SparkSession, src_dir: str, out_dir: str, test: str = MAIN_TEST) -> DataFrame:
    """The last finished results of ``start_funnel``; steps nobody reached have zeros."""
    grid = participants(spark, src_dir, test).select("group_name").distinct().select(
        "group_name", F.explode(F.array(*[F.lit(s) for s in FUNNEL])).alias("event_name")
    )
    keys = ["group_name", "event_name"]
    return grid.join(_latest(spark, f"{out_dir}/users"), keys, "left").join(_latest(spark, f"{out_dir}/events"), keys, "left").select(
        *keys,
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
    )


def ab_events_stream_funnel(
    spark: SparkSession, src_dir: str, feed: str | None = None, checkpoint_dir: str | None = None,
    out_dir: str | None = None, test: str = MAIN_TEST,
) -> DataFrame:
    """Per group and funnel step of an experiment: users and events, brought
    up to date with the event feed."""
    base = new_output_dir(spark, "ab_events_stream_funnel")
    out_dir = out_dir or f"{base}/funnel"
    for query in start_funnel(spark, src_dir, checkpoint_dir or f"{base}/checkpoint", out_dir, feed, test=test):
        query.awaitTermination()
    return latest_funnel(spark, src_dir, out_dir, test)
