"""Property tests on generated extracts (all values made up for the tests).

Generated lines mix repeated ids, padded, lower-case and unknown codes,
unreadable dates and numbers, blanks and returns.
"""

from __future__ import annotations

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import assert_same_rows, duckdb_rows, small_sources
from rxledger.functions.parse import parse_iso_date
from rxledger.functions.text import WHITESPACE, strip_white
from rxledger.operators import cleaning, quality
from rxledger.plans.loading import load_extracts, seed_dimensions
from rxledger.sources.tables import SOURCE_TABLES
from rxledger.sources.warehouse import Warehouse, work_root

ids = st.sampled_from(["T1", "T2", "T3", "T4", "t1", "", "  ", None])
dates = st.sampled_from(["2026-01-05", "2026-02-28", "2026-03-31", "2026-02-30", "2027-01-01", "05-Mar-2026", "", None])
skus = st.sampled_from(["A1", " a1", "a1\t", "ZZ", "", None])
customers = st.sampled_from(["C1", "c2 ", "C9", None])
units = st.sampled_from(["1", "-2", " 7", "12.5", "1O", "", None])
amounts = st.sampled_from(["10.00", "-4.50", "3", "1.234", "#VALUE!", "", None])
files = st.sampled_from(["bu01/sales_2026_01.csv", "bu01/sales_2026_02.csv", "bu02/sales_2026_02.csv"])
line = st.tuples(ids, dates, skus, customers, units, amounts, amounts, amounts, files)

LANDED = {
    "bu01/sales_2026_01.csv": dt.datetime(2026, 2, 2),
    "bu01/sales_2026_02.csv": dt.datetime(2026, 3, 2),
    "bu02/sales_2026_02.csv": dt.datetime(2026, 3, 3),
}


def _rows(lines):
    counters: dict[str, int] = {}
    out = []
    for tid, d, sku, cust, u, g, di, rb, f in lines:
        counters[f] = counters.get(f, 0) + 1
        out.append((tid, d, sku, cust, u, g, di, rb, f, counters[f], LANDED[f]))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=25))
def test_generated_extracts(spark, lines):
    src = small_sources(spark, _rows(lines))
    tagged = cleaning.clean_and_quarantine(spark, src).collect()
    assert len(tagged) == len(lines)
    rec = quality.reconcile(spark, src).first()
    assert rec["rows_balance"] and rec["net_balance"]

    folder = f"{work_root(spark)}/prop-{uuid.uuid4().hex[:8]}"
    for name in SOURCE_TABLES:
        src.frames[name].write.parquet(f"{folder}/{name}.parquet")
    assert_same_rows([tuple(r) for r in tagged], duckdb_rows(folder.removeprefix("file:"), cleaning.CLEAN_AND_QUARANTINE_SQL))

    warehouse = Warehouse.scratch(spark, "prop-load")
    seed_dimensions(warehouse, src)
    first = load_extracts(warehouse, src.sales_extract).collect()
    again = load_extracts(warehouse, src.sales_extract).collect()
    assert sum(r["rows_loaded"] for r in again) == 0
    assert warehouse.read("fact_sales").count() == sum(r["rows_loaded"] for r in first)


def test_values_are_stripped_of_any_white_space_at_either_end(spark):
    inner = ("a", "a b", "é", "x\x7f", "~", "1 2", "\x01")
    spaces = ("", *WHITESPACE, " \t　")
    expected = {f"{before}{value}{after}": value for value in inner for before in spaces for after in spaces}
    expected |= {None: None, "": "", " \t": "", " ": ""}
    rows = spark.createDataFrame([(value,) for value in expected], "value string")
    found = rows.select("value", strip_white("value").alias("stripped")).collect()
    assert {row.value: row.stripped for row in found} == expected


def test_only_real_iso_dates_are_read(spark):
    days = {"2024-02-29": dt.date(2024, 2, 29), " 2025-01-31\t": dt.date(2025, 1, 31)}
    days |= dict.fromkeys(("2025-02-30", "2025-13-01", "2025-1-01", "2025-01", "31/12/2025", "2025-01-01 10:00", "TBD", "", None))
    rows = spark.createDataFrame([(day,) for day in days], "day string")
    assert {row.day: row.read for row in rows.select("day", parse_iso_date("day").alias("read")).collect()} == days
