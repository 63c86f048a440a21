"""Withdrawn extracts and replayed rejects against loads that never had the fault.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duckdb_rows, small_sources
from rxledger.plans import loading
from rxledger.plans.corrections import WITHDRAW_EXTRACT_SQL, replay_quarantine, withdraw_extract, withdraw_extracts
from rxledger.sources.warehouse import Warehouse

FILES = ("bu00/sales_2026_01.csv", "bu00/sales_2026_02.csv", "bu00/sales_2026_03.csv")
LINES = [
    # id, file number, row, customer, gross
    ("T1", 0, 1, "C1", "10.00"),
    ("T2", 0, 2, "C1", "20.00"),
    ("T1", 1, 1, "C1", "11.00"),
    ("T3", 1, 2, "C9", "30.00"),
    ("T2", 1, 3, "C9", "21.00"),
    ("T4", 1, 4, "C1", "40.00"),
    ("T1", 2, 1, "C2", "12.00"),
    ("T2", 2, 2, "C2", "22.00"),
    ("T3", 2, 3, "C9", "31.00"),
    ("T3", 2, 4, "C1", "32.00"),
    (None, 2, 5, "C1", "50.00"),
    ("T5", 2, 6, "C9", "x"),
]


@pytest.fixture
def sources(spark):
    rows = [
        (tid, f"2026-0{file + 1}-05", "A1", customer, "1", gross, "0", "0", FILES[file], row, dt.datetime(2026, file + 2, 2))
        for tid, file, row, customer, gross in LINES
    ]
    return small_sources(spark, rows)


def loaded(spark, sources, files=FILES) -> Warehouse:
    warehouse = Warehouse.scratch(spark, "test")
    loading.seed_dimensions(warehouse, sources)
    loading.load_extracts(warehouse, sources.sales_extract.where(F.col("source_file").isin(list(files))))
    return warehouse


def content(warehouse: Warehouse, table: str) -> list[str]:
    return sorted(str(row) for row in warehouse.read(table).drop("loaded_at", "extracted_at").collect())


@pytest.mark.parametrize("gone", [FILES[:1], FILES[:2]])
def test_withdrawing_equals_never_loading(spark, sources, gone):
    warehouse = loaded(spark, sources)
    changes = withdraw_extracts(warehouse, gone).collect()
    expected = loaded(spark, sources, [file for file in FILES if file not in gone])
    for table in ("fact_sales", "quarantine_sales", "load_journal"):
        assert content(warehouse, table) == content(expected, table)
    assert {row.change for row in changes if row.source_file in gone} <= {"removed"}
    assert warehouse.read("etl_log").where("message LIKE 'withdrawn%'").count() == len(gone)


def test_stopped_withdrawal_is_completed(spark, sources, monkeypatch):
    warehouse, expected = loaded(spark, sources), loaded(spark, sources, FILES[1:])
    empty, calls = Warehouse.empty_partitions, []

    def stop(self, table, values):
        calls.append(table)
        if table == "load_journal":
            raise RuntimeError("stopped")
        empty(self, table, values)

    monkeypatch.setattr(Warehouse, "empty_partitions", stop)
    with pytest.raises(RuntimeError):
        withdraw_extracts(warehouse, FILES[:1])
    monkeypatch.undo()
    assert withdraw_extracts(warehouse, FILES[:1]).count() > 0 == withdraw_extracts(warehouse, FILES[:1]).count()
    for table in ("fact_sales", "load_journal"):
        assert content(warehouse, table) == content(expected, table)


def test_replay_releases_lines_once(spark, sources):
    warehouse = loaded(spark, sources)
    before = warehouse.read("fact_sales").count()
    customer = warehouse.read("dim_customer").where("customer_code = 'C1'").selectExpr("'C9' AS customer_code", "* EXCEPT (customer_code)")
    warehouse.append("dim_customer", customer)
    found = {(row.source_file[-6:-4], row.file_row): row for row in replay_quarantine(warehouse).collect()}
    # T3 of February is released; that of March is a repeat then, and so is T2, which January has.
    assert found["02", 2].released and found["02", 2].net_sales_eur == 30
    assert found["03", 3].new_reason == found["02", 3].new_reason == found["03", 4].new_reason == "duplicate transaction_id"
    assert found["03", 5].new_reason == "missing transaction_id" and found["03", 6].new_reason == "invalid number"
    assert warehouse.read("fact_sales").count() == before + 1
    stays = {row.gross_sales_eur: row.reason for row in warehouse.read("quarantine_sales").collect()}
    assert stays["x"] == "invalid number" and "30.00" not in stays and len(stays) == len(found) - 1
    again = replay_quarantine(warehouse)
    assert again.where("released").count() == 0 and again.count() == len(found) - 1
    assert warehouse.read("fact_sales").count() == before + 1


def test_withdrawal_matches_sql(spark, sf001):
    rows = [tuple(row) for row in withdraw_extract(spark, sf001).collect()]
    assert_same_rows(rows, duckdb_rows(sf001, WITHDRAW_EXTRACT_SQL))
    assert {row[3] for row in rows} == {"removed", "added"}
