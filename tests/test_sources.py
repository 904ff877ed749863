"""Readers, writers and SQL over views."""

import os

import pytest
from pyspark.sql import types as T

from marketlens.sources import load_table, read_raw, run_sql, write_report

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])


def test_csv_needs_schema_and_fails_fast(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as f:
        f.write("k,v\na,1\nb,not-a-number\n")
    with pytest.raises(ValueError):
        load_table(spark, path, fmt="csv")
    with pytest.raises(Exception):
        load_table(spark, path, fmt="csv", schema=SCHEMA).collect()


def test_partitioned_round_trip_and_sql(spark, scratch, sf001):
    players = read_raw(spark, sf001, "players")
    out = write_report(players, os.path.join(scratch, "players"), fmt="csv", partition_by=["race"])
    assert sorted(n.split("=")[0] for n in os.listdir(out) if "=" in n)[0] == "race"
    back = load_table(spark, out, fmt="csv", schema=players.drop("race").schema)
    assert back.count() == players.count()
    n = run_sql(spark, "SELECT count(*) AS n FROM p WHERE level >= :lvl", {"p": players}, {"lvl": 10}).collect()[0]["n"]
    assert n == players.filter("level >= 10").count()
