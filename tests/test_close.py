"""Reports from loaded tables under slicers, and the month-end close.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, small_sources
from rxledger.operators import quality, reports
from rxledger.plans.close import close_month, month_end_close, report_visuals
from rxledger.plans.loading import historical_load_into, load_extracts, seed_dimensions
from rxledger.sources.tables import spread
from rxledger.sources.warehouse import Warehouse, work_root

LINES = [
    # id, date, customer (C1 lies in North, C2 in South), gross, row
    ("T1", "2026-01-05", "C1", "100.00", 1),
    ("T2", "2026-01-06", "C2", "40.00", 2),
    ("T3", "2026-02-03", "C1", "60.00", 3),
    ("T4", "2026-03-03", "C1", "10.00", 4),
    ("T5", "31/12/2025", "C1", "5.00", 5),
]
PLANS = [("Budget 2026", 202600 + m, "A1", t, 5, Decimal(b)) for m, t, b in ((1, "T1", 80), (2, "T1", 50), (3, "T2", 30))]
MARKET = [(202600 + m, "Alpha", t, 9, Decimal(v)) for m, t, v in ((1, "T1", 400), (1, "T2", 100), (2, "T1", 300))]


@pytest.fixture
def sources(spark):
    rows = [
        (tid, date, "A1", customer, "1", gross, "0", "0", "bu00/sales_2026_03.csv", row, dt.datetime(2026, 4, 2))
        for tid, date, customer, gross, row in LINES
    ]
    return small_sources(spark, rows, plan_rows=PLANS, market_rows=MARKET)


def test_slicers_reach_every_visual_from_the_warehouse(spark, sources):
    warehouse = Warehouse.scratch(spark, "test")
    historical_load_into(warehouse, sources)
    for tables in (sources, warehouse.tables()):
        seen = {name: [tuple(r) for r in df.collect()] for name, df in report_visuals(spark, tables, 2026, [2], ["North"]).items()}
        margin = (60 - 2) / 60
        assert_same_rows(seen["overview_kpis"], [(160.0, margin, 60 / 300, 10 / 50)])  # year to date holds January too
        assert_same_rows(seen["region_performance"], [("North", 60.0, margin, 60 / 300, 10 / 50)])
        assert_same_rows(seen["bva_kpis"], [(60.0, 10 / 50, 130.0)])  # the full year's budget, of this region
        assert [row[1] for row in seen["monthly_actual_vs_budget"]] == [100.0, 60.0, 10.0]  # all months
        assert seen["brand_variance"] == [("Alpha", 60.0, 0.2)]
        assert [row[3] for row in seen["sales_by_brand_sku"]] == [60.0] * 3
    plan = warehouse.tables().sliced(2026, [2]).enriched._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_key" in plan
    whole = reports.overview_kpis(spark, warehouse.tables()).collect()
    assert_same_rows([tuple(r) for r in whole], [tuple(r) for r in reports.overview_kpis(spark, sources).collect()])


def test_month_closes_after_its_checks(spark, sources):
    steps = {r["step"]: r for r in month_end_close(spark, sources).collect()}
    assert {r["status"] for r in steps.values()} == {"OK"}, steps
    assert steps["close months"]["detail"] == "closed through 202603"


def test_later_date_in_an_old_file_keeps_the_month_open(spark):
    """January's file has a line dated March; February is to be closed."""
    lines = [("T1", "2026-01-05", 1), ("T2", "2026-03-06", 1), ("T3", "2026-02-03", 2)]
    rows = [
        (tid, date, "A1", "C1", "1", "10.00", "0", "0", f"bu00/sales_2026_0{month}.csv", row, dt.datetime(2026, month + 1, 2))
        for row, (tid, date, month) in enumerate(lines, 1)
    ]
    sources = small_sources(spark, rows, plan_rows=PLANS, market_rows=MARKET, closed_through=202512)
    steps = {r["step"]: r for r in month_end_close(spark, sources).collect()}
    assert steps["data-quality checks"]["status"] == "FAIL" and "month_after_last_closed: 1" in steps["data-quality checks"]["detail"]
    assert steps["close months"]["status"] == "SKIPPED"


def test_damaged_fact_keeps_the_month_open(spark, sources):
    warehouse = Warehouse.scratch(spark, "test")
    seed_dimensions(warehouse, sources)
    loads = load_extracts(warehouse, sources.sales_extract, close=False)
    warehouse.append("fact_sales", warehouse.read("fact_sales").where("transaction_id = 'T1'").checkpoint())
    steps = {step: status for step, status, _ in close_month(warehouse, sources.sales_extract, loads, 202603)}
    assert steps["data-quality checks"] == steps["reconciliation"] == "FAIL"
    assert steps["close months"] == steps["forecast snapshot"] == "SKIPPED"
    assert warehouse.read("dim_calendar").where("is_closed = 'Y'").agg(F.max("month_key")).first()[0] == 202602
    actions = {r["action"]: r["message"] for r in spark.read.parquet(f"{warehouse.root}/action_log").collect()}
    assert actions["ValidateData"] == "FAIL: duplicate_transaction_id: 1"
    assert actions["CloseMonth"].startswith("202603 stays open. data-quality checks: duplicate_transaction_id: 1")


def test_verdict_is_logged(spark, sources):
    warehouse = Warehouse.scratch(spark, "test")
    assert quality.dq_verdict(spark, sources, warehouse).first()["verdict"] == "FAIL"  # March is open
    assert warehouse.last_action("ValidateData") is not None


def test_checks_do_not_move_lines_to_meet_the_masters(spark, sources):
    """Also when the masters are too large for Spark to send them to every task by itself."""
    loaded = sources.with_sales(tagged=sources.tagged.checkpoint())
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    try:
        plan = quality.dq_suite_of(loaded)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan


def test_lines_are_spread_only_if_half_the_cores_would_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    path = f"{work_root(spark)}/test-{uuid.uuid4().hex}"
    lines = spark.range(1000).selectExpr("'a.csv' AS source_file", "id AS file_row")
    for files, moved in ((cores // 2 + 1, False), (1, cores > 1)):
        lines.repartition(files, "file_row").write.parquet(f"{path}/{files}")
        read = spark.read.parquet(f"{path}/{files}")
        assert read.rdd.getNumPartitions() == files
        assert ("Exchange" in spread(read)._jdf.queryExecution().executedPlan().toString()) == moved
