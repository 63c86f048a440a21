"""CSV extract reading, insert-only loads over the odd tables, and stream restarts.

Extract rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from helpers import small_sources
from rxledger.operators import quality
from rxledger.plans import loading
from rxledger.plans.loading import load_extracts, monthly_load, seed_dimensions
from rxledger.sources.csv_extract import EXTRACT_HEADER, HeaderError, read_extract_csv, read_headers
from rxledger.sources.export import write_csv
from rxledger.sources.warehouse import Warehouse, work_root
from rxledger.streaming import inbox as stream


def _extract_file(spark, folder: str, name: str, rows: list[tuple], landed: dt.datetime) -> None:
    df = spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in EXTRACT_HEADER)).coalesce(1)
    write_csv(df, f"{folder}/{name}")
    stamp = landed.replace(tzinfo=dt.timezone.utc).timestamp()
    local = f"{folder}/{name}".removeprefix("file:")
    for part in os.listdir(local):
        if part.startswith("part-"):
            os.utime(os.path.join(local, part), (stamp, stamp))


def _rows(prefix: str, n: int, month: int, bad_every: int = 0):
    out = []
    for i in range(n):
        tid = f"{prefix}{i:05d}" if not (bad_every and i % bad_every == 0) else f"{prefix}{i - 1:05d}"
        out.append((tid, f"2026-0{month}-1{i % 9}", " a1" if i % 5 == 0 else "A1", "C1", str(i % 7 - 1),
                    f"{10 + i}.50", "" if i % 4 == 0 else "1.00", "0.25"))
    return out


@pytest.fixture()
def inbox(spark):
    folder = f"{work_root(spark)}/test-inbox-{uuid.uuid4().hex[:8]}"
    _extract_file(spark, folder, "bu01/sales_2026_01.csv", _rows("INV1", 40, 1, bad_every=9), dt.datetime(2026, 2, 2))
    _extract_file(spark, folder, "bu01/sales_2026_02.csv", _rows("INV1", 30, 2), dt.datetime(2026, 3, 2))
    _extract_file(spark, folder, "bu01/sales_2026_03.csv", _rows("INV3", 25, 3), dt.datetime(2026, 4, 2))
    return folder


def test_csv_reader_keeps_file_order(spark, inbox):
    df = read_extract_csv(spark, [f"{inbox}/bu01/sales_2026_01.csv"], inbox)
    rows = sorted(df.collect(), key=lambda r: r["file_row"])
    assert [r["file_row"] for r in rows] == list(range(1, 41))
    assert rows[0]["source_file"] == "bu01/sales_2026_01.csv"
    assert rows[5]["sku_code"] == " a1" and rows[0]["discount_eur"] is None


def test_csv_reader_refuses_missing_columns(spark, tmp_path):
    bad = spark.createDataFrame([("x", "y")], "Transaction_ID string, Units string")
    path = f"{work_root(spark)}/bad-{uuid.uuid4().hex[:8]}"
    write_csv(bad, path)
    with pytest.raises(HeaderError, match="Invoice_Date"):
        read_extract_csv(spark, [path], work_root(spark))


def _stream_sources(spark):
    return small_sources(spark, [])


def test_stream_restart_loads_nothing_twice(spark, inbox):
    warehouse = Warehouse.scratch(spark, "test-stream")
    seed_dimensions(warehouse, _stream_sources(spark))
    checkpoint = f"{warehouse.root}/_stream_checkpoint"
    stream.run_inbox_stream(spark, inbox, warehouse, checkpoint, files_per_batch=1)
    first = sorted(tuple(r) for r in stream.stored_lines(warehouse).collect())
    totals = {r["month_key"]: r["rows"] for r in stream.monthly_totals(warehouse).collect()}
    # A restart from the same checkpoint, and a replay with a fresh checkpoint,
    # both leave the stored lines unchanged.
    stream.run_inbox_stream(spark, inbox, warehouse, checkpoint, files_per_batch=1)
    stream.run_inbox_stream(spark, inbox, warehouse, f"{checkpoint}-replay", files_per_batch=2)
    again = sorted(tuple(r) for r in stream.stored_lines(warehouse).collect())
    assert again == first
    assert warehouse.read("fact_sales").count() == len(first)
    assert {r["month_key"]: r["rows"] for r in stream.monthly_totals(warehouse).collect()} == totals
    # February resends January's ids; only those January never carried
    # (its repeated lines replaced ids 0, 9, 18 and 27) are new.
    febs = sorted(r[0] for r in first if r[1] == "bu01/sales_2026_02.csv")
    assert febs == ["INV100000", "INV100009", "INV100018", "INV100027"]
    # The same files as one batch load the same lines.
    batch = read_extract_csv(
        spark, [f"{inbox}/bu01/sales_2026_0{m}.csv" for m in (1, 2, 3)], inbox
    )
    other = Warehouse.scratch(spark, "test-batch")
    seed_dimensions(other, _stream_sources(spark))
    load_extracts(other, batch)
    assert sorted(tuple(r) for r in stream.stored_lines(other).collect()) == first


def test_odd_tables_conserve_rows_and_money(spark, odd_dir):
    row = quality.reconcile(spark, odd_dir).first()
    assert row["rows_balance"] and row["net_balance"]
    report = monthly_load(spark, odd_dir).collect()
    assert sum(r["rows_read"] for r in report) == row["source_rows"]
    assert all(r["rows_already_present"] >= 0 for r in report)
    stored = sum(r["rows_loaded"] for r in report)
    assert stored <= row["clean_rows"] + sum(r["rows_clean"] for r in report)


def test_files_with_other_column_orders_load_in_one_batch(spark, inbox):
    """One file has its columns reversed and one more; another lacks a column and alone is refused."""
    names = [*EXTRACT_HEADER[::-1], "Remark"]
    rows = [(*row[::-1], "x") for row in _rows("INV4", 6, 3)]
    write_csv(spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in names)), f"{inbox}/bu01/sales_2026_04.csv")
    paths = [f"{inbox}/bu01/sales_2026_0{m}.csv" for m in (3, 4)]
    found = {r["transaction_id"]: r for r in read_extract_csv(spark, paths, inbox).collect()}
    assert len(found) == 31 and found["INV400002"]["file_row"] == 3
    assert (found["INV400002"]["gross_sales_eur"], found["INV300002"]["gross_sales_eur"]) == ("12.50", "12.50")

    short = spark.createDataFrame([("x",) * 7], ", ".join(f"`{h}` string" for h in EXTRACT_HEADER if h != "Units"))
    write_csv(short, f"{inbox}/bu01/sales_2026_05.csv")
    warehouse = Warehouse.scratch(spark, "test-layouts")
    seed_dimensions(warehouse, _stream_sources(spark))
    stream.run_inbox_stream(spark, inbox, warehouse, f"{warehouse.root}/_checkpoint")
    log = {r["source_file"][-6:-4]: (r["status"], r["message"]) for r in warehouse.read("etl_log").collect()}
    assert {month for month, run in log.items() if run[0] == "OK"} == {"01", "02", "03", "04"}
    assert log["05"] == ("FAIL", "Header mismatch, missing columns: ['Units']")


@pytest.mark.parametrize("files_per_batch", [1, 16])
def test_stream_loads_only_whole_extracts(spark, files_per_batch):
    """An extract in three parts, the second of which repeats ids of the first; its marker comes late."""
    folder = f"{work_root(spark)}/test-inbox-{uuid.uuid4().hex[:8]}"
    name = f"{folder}/bu01/sales_2026_01.csv"
    header = ", ".join(f"`{h}` string" for h in EXTRACT_HEADER)
    for start in (0, 5, 20):
        rows = spark.createDataFrame(_rows("INV1", 30, 1)[start : start + 10], header)
        rows.coalesce(1).write.mode("append").csv(name, header=True)
    _extract_file(spark, folder, "bu01/sales_2026_02.csv", _rows("INV2", 5, 2), dt.datetime(2026, 3, 2))
    marker = f"{name}/_SUCCESS".removeprefix("file:")
    os.remove(marker)
    warehouse = Warehouse.scratch(spark, "test-parts")
    seed_dimensions(warehouse, _stream_sources(spark))
    stream.run_inbox_stream(spark, folder, warehouse, f"{warehouse.root}/_checkpoint", files_per_batch=files_per_batch)
    assert {r["source_file"] for r in stream.stored_lines(warehouse).collect()} == {"bu01/sales_2026_02.csv"}
    open(marker, "w").close()
    _extract_file(spark, folder, "bu01/sales_2026_03.csv", _rows("INV3", 5, 3), dt.datetime(2026, 4, 2))
    stream.run_inbox_stream(spark, folder, warehouse, f"{warehouse.root}/_checkpoint", files_per_batch=files_per_batch)
    stored = stream.stored_lines(warehouse).groupBy("source_file").count().collect()
    assert {tuple(r) for r in stored} == {(f"bu01/sales_2026_0{m}.csv", n) for m, n in ((1, 25), (2, 5), (3, 5))}
    rejects = stream.quarantine_by_file(warehouse).collect()
    assert [tuple(r) for r in rejects] == [("bu01/sales_2026_01.csv", "duplicate transaction_id", 5)]
    assert warehouse.read("etl_log").count() == 3


def test_many_small_files_are_loaded_together(spark):
    """Twenty files that wait in the inbox make one micro-batch, so the steps of a load run once."""
    folder = f"{work_root(spark)}/test-inbox-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder.removeprefix("file:"))
    for day in range(20):
        with open(f"{folder}/sales_{day:02d}_2026_01.csv".removeprefix("file:"), "w") as file:
            file.write(",".join(EXTRACT_HEADER) + f"\nINV{day:05d},2026-01-10,A1,C1,1,10.00,0,0\n")
    warehouse = Warehouse.scratch(spark, "test-small-files")
    seed_dimensions(warehouse, _stream_sources(spark))
    stream.run_inbox_stream(spark, folder, warehouse, f"{warehouse.root}/_checkpoint")
    runs = warehouse.read("etl_log")
    assert (runs.count(), runs.select("run_at").distinct().count()) == (20, 1)


@pytest.mark.parametrize("most_sent", [0, 1000])
def test_only_lines_of_repeated_or_stored_ids_are_compared(spark, inbox, monkeypatch, most_sent):
    """The lines stored are the same whether such ids are sent to every task or met by a shuffle."""
    monkeypatch.setattr(loading, "MOST_SENT_IDS", most_sent)
    warehouse = Warehouse.scratch(spark, "test-compared")
    seed_dimensions(warehouse, _stream_sources(spark))
    for months, undecided, lines in (((1,), 4, 36), ((2, 3), 26, 65)):
        batch = read_extract_csv(spark, [f"{inbox}/bu01/sales_2026_0{m}.csv" for m in months], inbox)
        assert loading._undecided_ids(warehouse, batch).count() == undecided
        load_extracts(warehouse, batch)
        assert warehouse.read("fact_sales").count() == warehouse.read("load_journal").count() == lines


def test_lines_stay_in_place_while_they_are_numbered(spark, inbox):
    plan = read_extract_csv(spark, [f"{inbox}/bu01/sales_2026_01.csv"], inbox)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_lines_are_not_moved_to_meet_the_masters(spark, inbox):
    """Also when the masters are too large for Spark to send them to every task by itself."""
    warehouse = Warehouse.scratch(spark, "masters")
    seed_dimensions(warehouse, _stream_sources(spark))
    lines = read_extract_csv(spark, [f"{inbox}/bu01/sales_2026_01.csv"], inbox).checkpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        tagged = loading.tag_sales_lines(lines, *loading.known_codes(warehouse), repeats=False)
        plan = tagged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan


def test_large_deliveries_are_loaded_in_few_micro_batches(spark, inbox, monkeypatch):
    """45 files of 50 MB come to one load, and its scans give each core several tasks."""
    assert 45 * (50 << 20) <= stream.BATCH_BYTES
    name, seen = "spark.sql.files.minPartitionNum", []
    warehouse, whole = Warehouse.scratch(spark, "tasks"), loading.stage
    monkeypatch.setattr(loading, "stage", lambda *args: seen.append(spark.conf.get(name, None)) or whole(*args))
    loading.read_delivery(warehouse, [f"{inbox}/bu01/sales_2026_01.csv"], inbox)
    assert seen == [str(4 * spark.sparkContext.defaultParallelism)] and spark.conf.get(name, None) is None


def test_headers_of_many_extracts_take_one_read_for_each_layout(spark, tmp_path):
    layouts = {"a": 'Units,"SKU, Code",x', "b": "x,Units"}
    for name, header in layouts.items():
        for n in range(10):
            (tmp_path / f"{name}{n}.csv").write_text(f"{header}\n{n},2,3\n")
    folder = tmp_path / "parts.csv"
    folder.mkdir()
    (folder / "part-0.csv").write_text("")
    (folder / "part-1.csv").write_text("x,Units\n1,2\n")
    (folder / "_SUCCESS").write_text("")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "late.csv").write_text("\nx,Units\n1,2\n")
    expected = {"a": ("Units", "SKU, Code", "x"), "b": ("x", "Units"), "p": ("x", "Units"), "e": (), "l": ("x", "Units")}

    def last_job() -> int:
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=-1)

    spark.range(1).collect()
    before = last_job()
    headers = read_headers(spark, [str(path) for path in tmp_path.iterdir()])
    assert {path.rsplit("/", 1)[1]: header for path, header in headers.items()} == {
        path.name: expected[path.name[0]] for path in tmp_path.iterdir()
    }
    # One for each of the two layouts, the empty file and the one that starts with an empty line.
    assert last_job() - before <= 4
