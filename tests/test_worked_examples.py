"""Hand-worked examples: cleaning order, variance in months with sales, forecast snapshot.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helpers import small_sources
from rxledger.operators import cleaning, kpis, quality, reports
from rxledger.operators.enrichment import actuals_at_plan_grain
from rxledger.plans.loading import load_extracts, load_named_extract, seed_dimensions
from rxledger.plans.planning import snapshot_forecast
from rxledger.sources.csv_extract import EXTRACT_HEADER, HeaderError
from rxledger.sources.warehouse import Warehouse

LANDED = dt.datetime(2026, 4, 2, 6, 0)


def _line(tid, date, sku, cust, units, gross, disc, reb, row, file="bu00/sales_2026_03.csv"):
    return (tid, date, sku, cust, units, gross, disc, reb, file, row, LANDED)


CLEANING_ROWS = [
    _line("T1", "2026-01-05", "a1 ", "c1", "10", "100.00", "5.00", "2.00", 1),
    _line("T1", "2026-01-05", "A1", "C1", "10", "100.00", "5.00", "2.00", 2),
    _line("T2", "2026-01-06", "ZZ", "C9999", "1", "10.00", "0", "0", 3),
    _line("T2", "2026-01-06", "A1", "C1", "1", "10.00", "0", "0", 4),
    _line("T3", "2026-01-07", "A1", "C9999", "2", "20.00", "0", "0", 5),
    _line("T4", None, "A1", "C1", "3", "30.00", "0", "0", 6),
    _line("T5", "2026-02-01", "A1", "C1", "-2", "-20.00", "-1.00", "-0.40", 7),
    _line("T6", "2026-03-01", None, "C1", "4", "40.00", "0", "0", 8),
    # Odd lines: blank id, tab-padded code, unreadable numbers and date.
    _line("  ", "2026-01-08", "A1", "C1", "1", "1.00", "", "", 9),
    _line("T7", "2026-01-09", "\tA1", "C1", "1O", "1.00", None, None, 10),
    _line("T8", "31/12/2025", "A1", "C1", "1", "1.00", "", "", 11),
    _line("T9", "2026-01-10", "A1", "C1", "1", "#VALUE!", "", "", 12),
]


def test_cleaning_rules_apply_in_order(spark):
    src = small_sources(spark, CLEANING_ROWS)
    tagged = {r["file_row"]: r for r in cleaning.clean_and_quarantine(spark, src).collect()}
    assert tagged[1]["reason"] is None and tagged[1]["sku_code"] == "A1" and tagged[1]["customer_code"] == "C1"
    assert tagged[2]["reason"] == "duplicate transaction_id"
    assert tagged[3]["reason"] == "sku not in dim_product"
    assert tagged[4]["reason"] == "duplicate transaction_id"
    assert tagged[5]["reason"] == "customer not in dim_customer"
    assert tagged[6]["reason"] == "null invoice_date"
    assert tagged[7]["reason"] is None and tagged[7]["units"] == -2
    assert tagged[8]["reason"] == "sku not in dim_product"
    assert tagged[9]["reason"] == "missing transaction_id"
    assert tagged[10]["reason"] == "invalid number" and tagged[10]["sku_code"] == "A1"
    assert tagged[11]["reason"] == "null invoice_date"
    assert tagged[12]["reason"] == "invalid number" and tagged[12]["gross_sales_eur"] is None


def test_reconcile_to_the_cent(spark):
    src = small_sources(spark, CLEANING_ROWS[:8])
    row = quality.reconcile(spark, src).first()
    assert row["source_net"] == Decimal("277.40")
    assert row["quarantined_net"] == Decimal("203.00")
    assert row["warehouse_net"] == Decimal("74.40")
    assert row["rows_balance"] and row["net_balance"]


def test_reload_is_insert_only(spark):
    src = small_sources(spark, CLEANING_ROWS[:8])
    warehouse = Warehouse.scratch(spark, "test-reload")
    seed_dimensions(warehouse, src)
    first = load_extracts(warehouse, src.sales_extract).first()
    assert (first["rows_loaded"], first["rows_already_present"], first["closed_through"]) == (2, 0, 202602)
    assert first["net_sales_loaded"] == Decimal("74.40")
    second = load_extracts(warehouse, src.sales_extract).first()
    assert (second["rows_loaded"], second["rows_already_present"]) == (0, 2)
    assert warehouse.read("fact_sales").count() == 2
    assert warehouse.read("quarantine_sales").count() == 6
    closed = {r["month_key"]: r["is_closed"] for r in warehouse.read("dim_calendar").collect()}
    assert closed == {202601: "Y", 202602: "Y", 202603: "N"}
    assert warehouse.read("etl_log").count() == 2


def _sale(tid, month, cust, amount, row):
    return _line(tid, f"2026-0{month}-15", "A1", cust, "1", f"{amount}.00", "0", "0", row)


def test_variance_counts_budget_in_months_with_sales(spark):
    budget = [("Budget 2026", 202600 + m, "A1", t, 1, Decimal(v)) for m in (1, 2, 3) for t, v in (("T1", 100), ("T2", 40))]
    sales = [_sale("S1", 1, "C1", 100, 1), _sale("S2", 2, "C1", 120, 2), _sale("S3", 1, "C2", 50, 3)]
    src = small_sources(spark, sales, plan_rows=budget)
    cells = {r["region"]: r for r in reports.var_vs_budget_by_brand_region(spark, src).collect()}
    assert cells["North"]["budget_in_sales_months"] == 200 and abs(cells["North"]["var_vs_budget_pct"] - 0.10) < 1e-12
    assert cells["South"]["budget_in_sales_months"] == 40 and abs(cells["South"]["var_vs_budget_pct"] - 0.25) < 1e-12
    total = reports.bva_kpis(spark, src).first()
    assert total["net_sales"] == 270 and total["budget_full_year"] == 420
    assert abs(total["var_vs_budget_pct"] - (270 - 280) / 280) < 1e-12
    monthly = {r["month_start"].month: r for r in reports.monthly_actual_vs_budget(spark, src).collect()}
    assert monthly[3]["net_sales"] is None and monthly[3]["budget_net_sales"] == 140


def test_forecast_snapshot_freezes_months_to_actuals(spark):
    plan = [("FC 2026-Q1", 202600 + m, "A1", "T1", 10, Decimal("100.00")) for m in (1, 2, 3)]
    sales = [
        _line("A", "2026-01-10", "A1", "C1", "8", "74.40", "0", "0", 1),
        _line("B", "2026-03-10", "A1", "C1", "3", "30.00", "0", "0", 2),
    ]
    src = small_sources(spark, sales, plan_rows=plan)
    warehouse = Warehouse.scratch(spark, "test-snapshot")
    warehouse.overwrite("dim_version", src.version_sheet)
    warehouse.overwrite("fact_plan", src.plan_sheet.withColumnRenamed("version", "version_name"))
    actuals = actuals_at_plan_grain(spark, src)
    rows = {r["month_key"]: r for r in snapshot_forecast(warehouse, actuals, "FC 2026-S1", 202602).collect()}
    assert (rows[202601]["units"], rows[202601]["net_sales_eur"]) == (8, Decimal("74.40"))
    assert (rows[202602]["units"], rows[202602]["net_sales_eur"]) == (0, Decimal("0.00"))
    assert (rows[202603]["units"], rows[202603]["net_sales_eur"]) == (10, Decimal("100.00"))
    refused = snapshot_forecast(warehouse, actuals, "fc 2026-s1", 202603)
    assert refused.count() == 0
    assert warehouse.read("fact_plan").where("version_name = 'FC 2026-S1'").count() == 3


def test_extract_in_parts_loads_as_one_file(spark, tmp_path):
    """Parts that landed at different times follow one another by name and are loaded once."""
    import os

    from rxledger.sources.csv_extract import EXTRACT_HEADER, read_extract_csv

    folder = tmp_path / "bu01" / "sales_2026_01.csv"
    folder.mkdir(parents=True)
    for part in range(3):
        lines = [",".join(EXTRACT_HEADER)]
        lines += [f"INV{part}{i},2026-01-10,A1,C1,1,10.00,0,0" for i in range(2)] + ["INV00,2026-01-11,A1,C1,5,50.00,0,0"]
        path = folder / f"part-0000{part}.csv"
        path.write_text("\n".join(lines) + "\n")
        os.utime(path, (1_770_000_000 - 60 * part,) * 2)
    batch = read_extract_csv(spark, str(folder), str(tmp_path))
    rows = sorted((row.file_row, row.transaction_id) for row in batch.collect())
    assert [n for n, _ in rows] == list(range(1, 10)) and rows[0][1] == "INV00" and rows[3][1] == "INV10"
    src = small_sources(spark, CLEANING_ROWS[:1])
    warehouse = Warehouse.scratch(spark, "test-parts")
    seed_dimensions(warehouse, src)
    report = load_extracts(warehouse, batch).collect()
    assert [(row.rows_read, row.rows_loaded, row.rows_quarantined) for row in report] == [(9, 6, 3)]
    fact = warehouse.read("fact_sales")
    assert fact.count() == 6 and fact.where("transaction_id = 'INV00'").first()["units"] == 1


def test_load_by_name_logs_failed_and_good_deliveries(spark, tmp_path):
    """An extract first comes without its units, then complete; another never arrives."""
    warehouse = Warehouse.scratch(spark, "test-named")
    seed_dimensions(warehouse, small_sources(spark, CLEANING_ROWS[:1]))
    file = tmp_path / "sales_2026_01.csv"
    file.write_text(",".join(c for c in EXTRACT_HEADER if c != "Units") + "\nINV1,2026-01-10,A1,C1,10.00,0,0\n")
    with pytest.raises(HeaderError):
        load_named_extract(warehouse, str(tmp_path), file.name)
    assert warehouse.read("fact_sales").count() == 0
    file.write_text(",".join(EXTRACT_HEADER) + "\nINV1,2026-01-10,A1,C1,1,10.00,0,0\nINV2,31/12/2025,A1,C1,1,10.00,0,0\n")
    load_named_extract(warehouse, str(tmp_path), file.name)
    with pytest.raises(AnalysisException):
        load_named_extract(warehouse, str(tmp_path), "sales_2026_02.csv")
    runs = warehouse.read("etl_log").orderBy("run_id").collect()
    assert [(run.run_id, run.status, run.rows_loaded) for run in runs] == [(1, "FAIL", None), (2, "OK", 1), (3, "FAIL", None)]
    assert runs[0].message == "Header mismatch, missing columns: ['Units']"
    assert runs[1].message == "read 2 | clean 1 | loaded 1 | already present 0 | quarantined 1"


def test_quarantine_keeps_delivered_values_until_the_file_is_repaired(spark):
    broken = [_line("A", "31/12/2025", " a1", "C1", "1O", "10.00", "0", "0", 1)]
    src = small_sources(spark, broken)
    warehouse = Warehouse.scratch(spark, "test-quarantine")
    seed_dimensions(warehouse, src)
    load_extracts(warehouse, src.sales_extract)
    kept = warehouse.read("quarantine_sales").first()
    assert (kept["invoice_date"], kept["sku_code"], kept["units"]) == ("31/12/2025", " a1", "1O")
    repaired = small_sources(spark, [_line("A", "2026-01-12", "A1", "C1", "1", "10.00", "0", "0", 1)])
    load_extracts(warehouse, repaired.sales_extract)
    assert warehouse.read("quarantine_sales").count() == 0 and warehouse.read("fact_sales").count() == 1


def test_stopped_snapshot_can_be_repeated(spark):
    src = small_sources(spark, [], plan_rows=[("FC 2026-Q1", 202601, "A1", "T1", 10, Decimal("100.00"))])
    warehouse = Warehouse.scratch(spark, "test-stopped")
    warehouse.overwrite("dim_version", src.version_sheet)
    warehouse.overwrite("fact_plan", src.plan_sheet.withColumnRenamed("version", "version_name"))
    rows = warehouse.read("fact_plan").withColumn("version_name", F.lit("FC new"))
    warehouse.append("fact_plan", rows)  # written, but the run stopped before the version was registered
    assert snapshot_forecast(warehouse, actuals_at_plan_grain(spark, src), "FC new", 202512).count() == 1
    assert warehouse.read("fact_plan").where("version_name = 'FC new'").count() == 1
    assert warehouse.read("dim_version").where("version_name = 'FC new'").count() == 1


def test_price_volume_mix_ends_with_the_last_year_of_sales(spark):
    src = small_sources(spark, [_sale("S1", 1, "C1", 100, 1)])
    assert [row["year"] for row in kpis.price_volume_mix(spark, src).collect()] == [2026]


def test_header_checks_and_sheet_helpers(spark):
    import pytest

    from rxledger.operators.enrichment import stack_plans
    from rxledger.sources.csv_extract import (
        EXTRACT_HEADER,
        HeaderError,
        check_header,
        check_header_by_position,
        require_rows,
        snake_headers,
    )

    check_header(list(reversed(EXTRACT_HEADER)) + ["Extra"])
    with pytest.raises(HeaderError, match="Units"):
        check_header([h for h in EXTRACT_HEADER if h != "Units"])
    check_header_by_position([f" {h.lower()} " for h in EXTRACT_HEADER])
    with pytest.raises(HeaderError, match="column 2"):
        check_header_by_position([EXTRACT_HEADER[0], EXTRACT_HEADER[2], *EXTRACT_HEADER[1:]])
    with pytest.raises(HeaderError, match="no lines"):
        require_rows(spark.createDataFrame([], "a string"))
    sheet = snake_headers(spark.createDataFrame([("Alpha", "x")], "` Brand ` string, `SKU_Code` string"))
    assert sheet.columns == ["brand_name", "sku_code"]
    budget = spark.createDataFrame([("Budget 2026", 1)], "version_name string, units int")
    forecast = spark.createDataFrame([(2, "FC 2026-Q1"), (2, "FC 2026-Q1")], "units int, version_name string")
    assert stack_plans(budget, forecast).count() == 3
