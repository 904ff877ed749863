"""Recovered differences against Python's sets."""

import random

from pyspark.sql import functions as F

from marketlens.llm.fingerprints import compared, differences


def test_long_texts_take_time_in_proportion(spark):
    """Two versions of several megabytes; steps beyond proportion would not end."""
    lines = [f"line {i} of a text made up for this test, which goes on for a while" for i in range(60_000)]
    df = spark.createDataFrame([("\n".join(lines), "\n".join(lines[:50_000])), ("x" * 3_000_000, "x" * 3_000_000)], "text string, cut string")
    a, b = compared(df, "text", {"cut": "cut"}).orderBy(F.length("text")).collect()
    assert (a.likeness_cut, b.likeness_cut) == (1.0, 5 / 6)
