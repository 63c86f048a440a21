"""Customer versions, a warehouse restored from exports, backlogs, late sales and budgets.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from helpers import small_sources
from rxledger.plans.accruals import expected_net_sales
from rxledger.plans.budgeting import spread_targets
from rxledger.plans.customer_history import HISTORY, apply_delivery, sales_by_version
from rxledger.plans.loading import historical_load_into, load_backlog, load_named_extract, seed_dimensions
from rxledger.plans.restore import restore_warehouse
from rxledger.sources.csv_extract import EXTRACT_HEADER, HeaderError
from rxledger.sources.export import bundle_datasets, write_csv
from rxledger.sources.warehouse import TABLES, Warehouse, work_root

MASTER = "customer_code string, customer_name string, channel string, territory_code string, city string"
LANDED = dt.datetime(2026, 2, 2)


def lines(n: int) -> list[tuple]:
    return [(f"T{i}", f"2026-01-1{i}", "A1", "C1", "2", f"{10 + i}.00", "1.00", None) for i in range(n)]


def test_versions_open_and_close_with_deliveries(spark):
    warehouse = Warehouse.scratch(spark, "test")
    first = [("C1", "One", "Tender", "T1", None), ("C2", "Two", "Tender", "T1", "X")]
    later = [("C1", "One", "Tender", "T2", None), ("C3", "Three", "Tender", "T1", "X")]
    apply_delivery(warehouse, spark.createDataFrame(first, MASTER), dt.date(2025, 1, 1))
    for _ in range(2):
        apply_delivery(warehouse, spark.createDataFrame(later, MASTER), dt.date(2026, 1, 1))
    # C2 was not delivered again and keeps its version.
    found = {(r.customer_code, r.valid_from.year): (r.territory_code, r.valid_to) for r in warehouse.read(HISTORY).collect()}
    assert found == {
        ("C1", 2025): ("T1", dt.date(2025, 12, 31)), ("C1", 2026): ("T2", None), ("C2", 2025): ("T1", None), ("C3", 2026): ("T1", None)
    }
    with pytest.raises(ValueError, match="2026-01-01"):
        apply_delivery(warehouse, spark.createDataFrame(first, MASTER), dt.date(2025, 6, 1))

    amounts = [Decimal("10.00"), Decimal("1.00"), Decimal("0.00")]
    days = ["2024-05-05", "2025-12-31", "2026-01-01"]
    clean = spark.createDataFrame(
        [("C1", dt.date.fromisoformat(day), *amounts) for day in days],
        "customer_code string, invoice_date date, gross_sales_eur decimal(12,2), discount_eur decimal(12,2), rebate_eur decimal(12,2)",
    )
    sums = {(r.customer_code, r.valid_from.year): (r.lines, r.net_sales_eur) for r in sales_by_version(warehouse.read(HISTORY), clean).collect()}
    assert sums == {("C1", 2025): (2, 18), ("C1", 2026): (1, 9), ("C2", 2025): (0, 0), ("C3", 2026): (0, 0)}


def test_restored_tables_equal_the_exported_ones(spark):
    rows = [(*row, "bu00/sales_2026_01.csv", i, LANDED) for i, row in enumerate([*lines(4), ("T0", "x", " a1", None, "1", "1", "", "")], 1)]
    plan = [("Budget 2026", 202601, "A1", "T1", 5, Decimal("50.00")), ("FC 2026-Q1", 202602, "A1", "T2", 6, Decimal("60.00"))]
    src = small_sources(spark, rows, plan_rows=plan, market_rows=[(202601, "Alpha", "T1", 9, Decimal("90.00")), (202602, "Alpha", "T1", 9, None)])
    folder = f"{work_root(spark)}/test-export-{uuid.uuid4().hex[:8]}"
    sheets = bundle_datasets(src)
    for name, df in sheets.items():
        write_csv(df.select(*df.columns[::-1]).toDF(*[f" {c.upper()}" for c in df.columns[::-1]]), f"{folder}/{name}")
    restored, original = (Warehouse.scratch(spark, "test") for _ in range(2))
    report = {r.table_name: (r.rows, r.amount_eur) for r in restore_warehouse(restored, folder, src.version_sheet).collect()}
    assert report["fact_sales"] == (4, 42) and report["fact_plan"] == (2, 110) and report["fact_market"] == (2, 90)
    historical_load_into(original, src)
    for table in TABLES:
        one, other = (sorted(str(r) for r in w.read(table).drop("loaded_at").collect()) for w in (restored, original))
        assert one == other, table

    write_csv(sheets["export_market"].drop("brand"), f"{folder}/export_market")
    untouched = Warehouse.scratch(spark, "test")
    with pytest.raises(HeaderError, match="export_market.brand_name"):
        restore_warehouse(untouched, folder, src.version_sheet)
    assert not any(untouched.exists(table) for table in TABLES)


def test_a_refused_extract_can_be_delivered_again(spark):
    inbox = f"{work_root(spark)}/test-backlog-{uuid.uuid4().hex[:8]}"
    names = ["sales_2026_01.csv", "sales_2026_02.csv"]
    whole = spark.createDataFrame(lines(4), ", ".join(f"`{h}` string" for h in EXTRACT_HEADER))
    write_csv(whole.where("Transaction_ID < 'T2'").select(*EXTRACT_HEADER[::-1]), f"{inbox}/{names[0]}")
    write_csv(whole.drop("Units"), f"{inbox}/{names[1]}")
    warehouse = Warehouse.scratch(spark, "test")
    seed_dimensions(warehouse, small_sources(spark, []))
    report = {r.source_file: (r.status, r.rows_loaded) for r in load_backlog(warehouse, inbox, names).collect()}
    assert report == {names[0]: ("OK", 2), names[1]: ("FAIL", None)}
    with pytest.raises(HeaderError):
        load_named_extract(warehouse, inbox, names[1])
    write_csv(whole, f"{inbox}/{names[1]}")
    assert load_named_extract(warehouse, inbox, names[1]).first()["rows_loaded"] == 2
    assert load_backlog(warehouse, inbox, names).agg({"rows_loaded": "sum"}).first()[0] == 0
    log = [(r.source_file[-6:-4], r.status) for r in warehouse.read("etl_log").orderBy("run_id").collect()]
    assert log[:4] == [("02", "FAIL"), ("01", "OK"), ("02", "FAIL"), ("02", "OK")] and len(log) == 6
    assert warehouse.read("fact_sales").count() == 4


def test_recent_months_grow_like_older_ones(spark):
    rows = [("s_2026_01.csv", 202601, 100), ("s_2026_02.csv", 202601, 50), ("s_2026_02.csv", 202602, 200), ("s_2026_03.csv", 202602, 100),
            ("s_2026_03.csv", 202603, 80), ("s_2026_03.csv", 202601, 15), ("s_2026_01.csv", 202602, 7), ("s_2026_01.csv", 202512, 7)]
    sales = spark.createDataFrame([(f, m, Decimal(n)) for f, m, n in rows], "source_file string, month_key int, net_sales_eur decimal(18,2)")
    found = {r.month_key: (r.reported_net_sales, round(r.expected_net_sales, 6)) for r in expected_net_sales(sales, 202601, 202603).collect()}
    # Months grow by half in their first month and by a tenth in their second.
    assert found == {202601: (165, 165), 202602: (300, 330), 202603: (80, 132)}


def test_targets_are_spread_to_the_cent(spark):
    cells = [("B", 202601, "A", f"T{i}", units, Decimal("1.00")) for i, units in enumerate((1, -1, 4))]
    cells = spark.createDataFrame(cells, "brand string, month_key int, sku_code string, territory_code string, units bigint, net_sales_eur decimal(22,2)")
    targets = spark.createDataFrame([("B", Decimal("1.55")), ("C", Decimal("9.00"))], "brand string, target_eur decimal(22,2)")
    found = [(r.territory_code, r.units, str(r.net_sales_eur)) for r in spread_targets(cells, targets).orderBy("territory_code").collect()]
    # 155 cents over three equal cells: two cents are left over, for the first two; units are halved and a bit.
    assert found == [("T0", 1, "0.52"), ("T1", -1, "0.52"), ("T2", 2, "0.51")]
