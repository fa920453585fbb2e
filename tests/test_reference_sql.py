"""Each report job with reference SQL returns the same rows as DuckDB running
that SQL over the same tables."""

from __future__ import annotations

import pytest

from orderlens.plans import customers, enrich, finance, geo, ingest, menu, monitor, operations, planning, rollups, sales, streams
from orderlens.plans.sql import available, reference_sql
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows

MODULES = [sales, customers, operations, menu, geo, finance, planning, monitor, enrich, ingest, rollups, streams]

# Jobs whose result may rightly be empty on some table sets.
MAY_BE_EMPTY = {"top_cancel_reason", "kitchen_bottleneck"}


def job_for(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import data_root

    path = f"{data_root()}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, tables, name):
    path, con = tables
    df = job_for(name)(spark, path)
    cols, got = rows_of_spark(df)
    want = rows_of_duck(con, reference_sql(name), cols)
    if name not in MAY_BE_EMPTY:
        assert want, f"{name}: reference result is empty, which proves nothing"
    ok, why = same_rows(got, want)
    assert ok, f"{name}: {why}"
