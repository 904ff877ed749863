"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.files import written


def components(edges: DataFrame) -> DataFrame:
    """Each vertex ``u`` that is not the smallest of its component, with the smallest as ``v``.

    ``edges`` has two columns of one orderable type; repeated edges, loops and
    both directions are fine, edges with a NULL end are ignored. Each step hangs every vertex's neighbours
    on the smallest one, so long chains fold up in a few steps. A vertex with very many neighbours is only
    ever reduced to its smallest neighbour and joined, never gathered.
    """
    a, b = edges.columns
    now = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    before = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        larger = written(larger, "larger_neighbours")
        low = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        now = written(smaller.unionByName(low.withColumnRenamed("low", "v")).distinct(), "smaller_neighbours")
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return now
        before = state
