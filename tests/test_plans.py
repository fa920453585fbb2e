"""Plans keep work in the JVM and push period filters to the Parquet scan."""

from __future__ import annotations

import re

import pytest

from orderlens.plans import customers, enrich, finance, geo, menu, monitor, operations, planning, rollups, sales

JOBS = [
    sales.sales_kpis, sales.channel_net_revenue, sales.daily_sales, customers.customer_kpis, customers.cohort_retention,
    operations.weekday_profile, operations.service_time_by_type, menu.top_products, menu.menu_quadrant,
    geo.area_ranking, finance.pnl_summary, planning.demand_forecast, planning.ingredient_needs,
    monitor.anomaly_alerts, enrich.classify_brand, enrich.enrich_orders, rollups.store_daily_scorecard,
    rollups.executive_summary,
]
PERIOD_JOBS = [sales.sales_kpis, sales.channel_net_revenue, operations.weekday_profile, menu.top_products, geo.area_ranking]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, mid_dir, job):
    text = plan(job(spark, mid_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text, f"{job.__name__} evaluates Python: {node}"


@pytest.mark.parametrize("job", PERIOD_JOBS, ids=lambda j: j.__name__)
def test_period_filter_reaches_scan(spark, mid_dir, job):
    text = plan(job(spark, mid_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(created_at,", text), text


def test_scan_reads_only_needed_columns(spark, mid_dir):
    text = plan(sales.payment_mix(spark, mid_dir))
    schema_line = [ln for ln in text.splitlines() if "ReadSchema" in ln][0]
    assert "payment_method" in schema_line and "address_text" not in schema_line


def _all_jobs():
    import inspect

    from orderlens.plans import ingest

    out = []
    for m in (sales, customers, operations, menu, geo, finance, planning, monitor, enrich, ingest, rollups):
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            params = [p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
            if fn.__module__ == m.__name__ and not name.startswith("_") and [p.name for p in params] == ["spark", "tables_dir"]:
                out.append(fn)
    return out


@pytest.mark.parametrize("job", _all_jobs(), ids=lambda j: f"{j.__module__.split('.')[-1]}.{j.__name__}")
def test_no_cartesian_products(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert "CartesianProduct" not in text, job.__name__


@pytest.mark.parametrize("job", _all_jobs(), ids=lambda j: f"{j.__module__.split('.')[-1]}.{j.__name__}")
def test_every_job_stays_in_the_jvm(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, f"{job.__name__} evaluates Python: {node}"
