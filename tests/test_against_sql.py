"""Every job that has reference SQL gives the same rows as DuckDB running
that SQL over the same raw tables, on regular data and on the odd tables
(NULLs, repeated rows, repeated keys)."""

import importlib
import os

import pytest

from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

MODULES = ("games", "purchases", "tickets", "experiments", "venues", "startups", "listings")
CASES = []
for m in MODULES:
    mod = importlib.import_module(f"marketlens.plans.{m}")
    for name in sorted(dir(mod)):
        if name.endswith("_SQL") and not name.startswith("_") and hasattr(mod, name[:-4].lower()):
            CASES.append((m, name[:-4].lower()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", CASES)
def test_matches_reference_sql(spark, module, job, folder):
    src = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    mod = importlib.import_module(f"marketlens.plans.{module}")
    df = getattr(mod, job)(spark, src)
    expected = rows_of_duck(duck(src), getattr(mod, job.upper() + "_SQL"))
    assert_same(rows_of_spark(df), expected, df.columns)
