"""Ad-hoc SQL questions over cleaned tables, and exporting result tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.plans.purchases import _paid, _players
from marketlens.plans.tickets import valid_orders
from marketlens.session import new_output_dir
from marketlens.sources import load_table, run_sql, write_report

# The default question: among players of at least a given level, how payer
# share and in-game spending differ by character class.
PAYERS_AND_SPEND_BY_CLASS = """
WITH spend AS (
  SELECT player_id, count(*) AS purchases, sum(amount) AS amount
  FROM purchases GROUP BY player_id
)
SELECT p.character_class,
       count(*) AS players,
       count_if(p.payer = 1) AS payers,
       try_divide(count_if(p.payer = 1), count(*)) AS payer_share,
       count(s.player_id) AS buyers,
       coalesce(sum(s.amount), 0) AS amount,
       try_divide(sum(s.amount), count(s.player_id)) AS amount_per_buyer
FROM players p LEFT JOIN spend s ON s.player_id = p.player_id
WHERE p.level >= :min_level
GROUP BY p.character_class
"""


def sql_question(
    spark: SparkSession,
    src_dir: str,
    text: str = PAYERS_AND_SPEND_BY_CLASS,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a parameterised SQL question over the views ``players`` and
    ``purchases`` (paid purchases, each transaction once)."""
    views = {"players": _players(spark, src_dir), "purchases": _paid(spark, src_dir)}
    return run_sql(spark, text, views, args if args is not None else {"min_level": 1})


DAILY_EVENT_TYPE_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("event_type_main", T.StringType()),
    T.StructField("orders", T.LongType()),
    T.StructField("tickets", T.LongType()),
    T.StructField("revenue_rub", T.DoubleType()),
    T.StructField("month", T.DateType()),
])


def report_export(
    spark: SparkSession, src_dir: str, out_dir: str | None = None, fmt: str = "csv"
) -> DataFrame:
    """Export daily orders, tickets and revenue per event type as files
    partitioned by month (CSV by default) and return them as read back.

    CSV is read back with its declared schema, so a malformed file fails.
    """
    out_dir = out_dir or new_output_dir(spark, "report_export")
    v = valid_orders(spark, src_dir)
    daily = v.groupBy(F.to_date("created_dt_msk").alias("day"), "event_type_main").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("tickets_count").cast("long").alias("tickets"),
        F.sum("revenue_rub").alias("revenue_rub"),
    ).withColumn("month", F.trunc("day", "month"))
    path = write_report(daily, f"{out_dir}/daily_event_type", fmt=fmt, partition_by=["month"])
    schema = DAILY_EVENT_TYPE_SCHEMA if fmt == "csv" else None
    back = load_table(spark, path, fmt=fmt, schema=schema)
    return back.select(*[f.name for f in DAILY_EVENT_TYPE_SCHEMA.fields])
