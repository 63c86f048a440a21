"""Helpers for comparing Spark results with DuckDB and building small inputs."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from rxledger.sources.tables import SOURCE_TABLES, SourceTables


def duckdb_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else f"{v:.6f}") for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Order-insensitive comparison; numbers compare with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"{len(a)} rows against {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)


EXTRACT_SCHEMA = (
    "transaction_id string, invoice_date string, sku_code string, customer_code string, units string, "
    "gross_sales_eur string, discount_eur string, rebate_eur string, source_file string, file_row bigint, "
    "extracted_at timestamp"
)


def small_sources(spark, sales_rows, *, plan_rows=(), market_rows=(), closed_through=202602) -> SourceTables:
    """Source tables of one product A1, customers C1 and C2 in two territories, and Jan-Mar 2026."""
    frames = {
        "sales_extract": spark.createDataFrame(list(sales_rows), EXTRACT_SCHEMA),
        "product_sheet": spark.createDataFrame(
            [("A1", "Alpha 10 mg", "Alpha", "Cardiology", "tab", dt.date(2020, 1, 1), None, Decimal("10.00"), Decimal("2.00"), "Active")],
            "sku_code string, sku_name string, brand string, therapeutic_area string, form_strength string, "
            "launch_date date, loe_date date, list_price_eur decimal(10,2), cogs_per_unit_eur decimal(10,2), status string",
        ),
        "customer_sheet": spark.createDataFrame(
            [("C1", "North Pharmacy", "Retail-Wholesaler", "T1", None), ("C2", "South Clinic", "Hospital", "T2", None)],
            "customer_code string, customer_name string, channel string, territory_code string, city string",
        ),
        "territory_sheet": spark.createDataFrame(
            [("T1", "North", "North", "Aland", "Rep A", dt.date(2020, 1, 1)), ("T2", "South", "South", "Aland", None, None)],
            "territory_code string, territory_name string, region string, country string, sales_rep string, rep_start_date date",
        ),
        "calendar_sheet": spark.createDataFrame(
            [
                (202600 + m, dt.date(2026, m, 1), f"{['Jan', 'Feb', 'Mar'][m - 1]}-2026", 2026, "Q1", f"FY2026-P0{m}",
                 "Y" if 202600 + m <= closed_through else "N")
                for m in (1, 2, 3)
            ],
            "month_key int, month_start date, month_name string, year int, quarter string, fiscal_period string, is_closed string",
        ),
        "version_sheet": spark.createDataFrame(
            [("Budget 2026", "Budget", 2026, None), ("FC 2026-Q1", "Forecast", 2026, 202601)],
            "version_name string, version_type string, plan_year int, cutoff_month int",
        ),
        "plan_sheet": spark.createDataFrame(
            list(plan_rows),
            "version string, month_key int, sku_code string, territory_code string, units int, net_sales_eur decimal(12,2)",
        ),
        "market_sheet": spark.createDataFrame(
            list(market_rows),
            "month_key int, brand string, territory_code string, market_units int, market_value_eur decimal(12,2)",
        ),
    }
    return SourceTables(spark, frames)
