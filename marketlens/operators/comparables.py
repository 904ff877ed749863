"""The most similar earlier rows of the same group, without comparing all pairs of a group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Gaps are compared in hundredths.
_STEP = 0.01

#: How much wider each search is than the one before.
_WIDEN = 16

#: Offers per task of a search, about; a spot meets a few dozen others, which are sorted in memory.
_TASK_OFFERS = 10_000


def _same_value(offers: DataFrame, days: int, most: int, final: bool) -> DataFrame:
    """For each spot up to ``most`` latest offers of exactly its value. Unless they are ``final``, every spot goes on asking."""
    latest = Window.partitionBy("_group", "_x").orderBy("_day", F.col("_other").desc()).rowsBetween(1 - most, 0)
    before = F.collect_list(F.struct("_day", "_other", "_carry")).over(latest)
    # The first offer of a spot comes last in this order, so it has all others before it.
    spots = offers.withColumn("_before", before).filter("_nth = 1").select("_group", "_x", "_day", F.reverse(
        F.filter("_before", lambda b: b["_day"] >= F.col("_day") - days)).alias("_before"))
    have = F.size("_before") if final else F.lit(0)
    return spots.select("_group", "_x", "_day", have.alias("_have"), F.posexplode("_before").alias("_nth", "_b")).select(
        "_group", "_x", "_day", (F.col("_nth") + 1).alias("_nth"), "_have", F.lit(0.0).alias("_gap"), "_b._other", "_b._carry")


def _search(asking: DataFrame, offers: DataFrame, width: float, days: int, most: int, tasks: int) -> DataFrame:
    """For each spot that asks, up to ``most`` nearest offers whose gap is below ``width``.

    Values fall into bins of that width and days into blocks, so all such offers are in the bin of
    the spot or one next to it, and in its block or the one before.
    """
    keys = ["_group", "_bin", "_block"]
    bins = F.array(*[F.floor(F.col("_x") / width) + d for d in (-1, 0, 1)])
    block = F.floor(F.col("_day") / (days + 1))
    spots = asking.select("*", F.explode(bins).alias("_bin")).select("*", F.explode(F.array(block - 1, block)).alias("_block"))
    others = offers.select(
        "_group", F.col("_x").alias("_other_x"), F.col("_day").alias("_other_day"), "_other", "_carry",
        F.floor(F.col("_x") / width).alias("_bin"), block.alias("_block"))
    gap = F.round(F.abs(F.col("_x") - F.col("_other_x")), 2)
    # Both sides are dealt alike: a task has as many spots on a large table as on a small one.
    pairs = spots.repartition(tasks, *keys).hint("merge").join(others.repartition(tasks, *keys), keys).filter(
        F.col("_other_day").between(F.col("_day") - days, F.col("_day"))).withColumn("_gap", gap).filter(F.col("_gap") < width)
    spot = Window.partitionBy("_group", "_x", "_day")
    nearest = spot.orderBy("_gap", F.col("_other_day").desc(), "_other")
    best = pairs.withColumn("_nth", F.row_number().over(nearest)).filter(F.col("_nth") <= most)
    return best.withColumn("_have", F.count(F.lit(1)).over(spot)).select("_group", "_x", "_day", "_nth", "_have", "_gap", "_other", "_carry")


def nearest_before(
    df: DataFrame, key: str, value: str, day: str, by: Sequence[str], carry: str, days: int = 180, k: int = 5
) -> DataFrame:
    """For each row the ``k`` other rows of its ``by`` group whose ``value`` is closest, among those dated the same
    ``day`` or up to ``days`` before.

    Returns ``key``, ``place`` (from 1), ``other`` (the other row's key), ``gap`` (rounded to hundredths) and
    the other row's ``carry``. Of equal gaps the later day comes first, then the smaller key. A row with fewer than
    ``k`` candidates has a line for each. ``key`` must be unique; NULL is a value like any other in ``by``; rows without a
    ``day`` or with a NULL or infinite ``value`` are left out.

    Rows that share group, value and day have the same candidates but for themselves, so they ask once for ``k + 1``,
    and at most that many of them are candidates. Offers of exactly the same value come from one pass in the order of
    days. Spots that are not served yet look in wider and wider bins. Those
    have few candidates near them by then, so crowded places cost no more than others.
    """
    x = F.col(value).cast("double")
    rows = df.filter((F.abs(x) < float("inf")) & F.col(day).isNotNull()).select(
        F.col(key).alias("_id"), F.struct(*[F.col(c).alias(c) for c in by]).alias("_group"),
        x.alias("_x"), F.unix_date(day).alias("_day"), F.col(carry).alias("_carry"))
    spot = Window.partitionBy("_group", "_x", "_day")
    offers = materialize(
        rows.withColumnRenamed("_id", "_other").withColumn("_nth", F.row_number().over(spot.orderBy("_other"))).filter(F.col("_nth") <= k + 1))
    # Between whole hundredths only equal values have no gap; others may round to none.
    span, count, whole = offers.agg(F.max("_x") - F.min("_x"), F.count(F.lit(1)), F.bool_and(F.round("_x", 2) == F.col("_x"))).first()
    span, tasks = span or 0.0, 1 + count // _TASK_OFFERS
    step = materialize(_same_value(offers, days, k + 1, bool(whole)))
    served, width, complete = [], 2 * _STEP, False
    while True:
        served.append(step.filter(F.col("_have") > k))
        short = step.filter(F.col("_have") <= k)
        # Every spot finds at least the row that asks.
        asking = short.filter("_nth = 1").select("_group", "_x", "_day")
        if complete or asking.isEmpty():
            served.append(short)
            break
        step, complete = materialize(_search(asking, offers, width, days, k + 1, tasks)), width > span + _STEP
        width *= _WIDEN
    found = reduce(DataFrame.unionByName, served).drop("_have").withColumnRenamed("_carry", "_theirs")
    pairs = rows.join(found, ["_group", "_x", "_day"]).filter("_id != _other")
    place = F.row_number().over(Window.partitionBy("_id").orderBy("_nth"))
    return pairs.withColumn("_place", place).filter(F.col("_place") <= k).select(
        F.col("_id").alias(key), F.col("_place").alias("place"), F.col("_other").alias("other"),
        F.col("_gap").alias("gap"), F.col("_theirs").alias(carry))
