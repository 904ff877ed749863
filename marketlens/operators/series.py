"""Forecasts of daily series with a weekly pattern."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekly_forecast(
    daily: DataFrame, series: str, day: str, value: str, start: dt.date, days: int, weeks: int = 16, half_life: float = 42.0
) -> DataFrame:
    """Expected ``value`` of each series on each of ``days`` days from ``start``: series, day, ``forecast`` (at least 0).

    Each series has a level per weekday and one growth for all of them, fitted to the ``weeks`` before
    ``start``; a day counts half as much as one ``half_life`` days later, so the forecast follows a change without chasing
    every week. ``daily`` has at most one row per series and day; missing days count as 0. Rows from ``start`` on are not looked at.
    A series that continues a weekly pattern with constant growth is forecast exactly.
    """
    known = daily.filter(F.col(day) < F.lit(start)).select(series, F.datediff(F.col(day), F.lit(start)).alias("_t"), F.col(value).alias("_y"))
    # The calendar is spelt out per series, so missing days take part with their weight.
    calendar = known.select(series).distinct().select(series, F.explode(F.sequence(F.lit(-7 * weeks), F.lit(-1))).alias("_t"))
    w, t, y = F.pow(F.lit(0.5), -F.col("_t") / half_life), F.col("_t"), F.coalesce(F.col("_y"), F.lit(0))
    right = known.withColumnRenamed(series, "_series").withColumnRenamed("_t", "_day")
    sums = calendar.join(right, F.col(series).eqNullSafe(F.col("_series")) & (F.col("_t") == F.col("_day")), "left").groupBy(
        series, F.pmod("_t", F.lit(7)).alias("_weekday")).agg(
        F.sum(w).alias("_w"), F.sum(w * t).alias("_wt"), F.sum(w * y).alias("_wy"), F.sum(w * t * t).alias("_wtt"), F.sum(w * t * y).alias("_wty"))
    whole = Window.partitionBy(series)
    growth = F.sum(F.col("_wty") - F.col("_wt") * F.col("_wy") / F.col("_w")).over(whole) / F.sum(
        F.col("_wtt") - F.col("_wt") ** 2 / F.col("_w")).over(whole)
    ahead = F.explode(F.filter(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: F.pmod(i, F.lit(7)) == F.col("_weekday")))
    rows = sums.withColumn("_growth", growth).withColumn("_t", ahead)
    expected = (F.col("_wy") + F.col("_growth") * (F.col("_t") * F.col("_w") - F.col("_wt"))) / F.col("_w")
    return rows.select(series, F.date_add(F.lit(start), F.col("_t")).alias(day), F.greatest(F.lit(0.0), expected).alias("forecast"))
