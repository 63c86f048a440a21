"""Queries without an exact SQL statement, checked against brute-force versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from helpers import duckdb_rows
from rxledger.operators import kpis
from rxledger.operators.enrichment import SALES_ENRICHED_SQL
from rxledger.operators.profiling import exact_quantiles
from rxledger.plans.loading import raw_import


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    exact = {
        m: (lines, customers)
        for m, lines, customers in duckdb_rows(
            sf001,
            "WITH e AS (" + SALES_ENRICHED_SQL + ") SELECT month_key, count(*), count(DISTINCT customer_code) FROM e GROUP BY 1",
        )
    }
    got = {r["month_key"]: r for r in kpis.approx_distinct_customers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for m, (lines, customers) in exact.items():
        assert got[m]["lines"] == lines
        assert abs(got[m]["customers"] - customers) <= 0.05 * customers


def test_approx_quantiles_within_rank_bound(spark, sf001):
    values = pd.DataFrame(
        duckdb_rows(sf001, "WITH e AS (" + SALES_ENRICHED_SQL + ") SELECT brand_name, CAST(net_sales_eur AS DOUBLE) FROM e"),
        columns=["brand", "v"],
    )
    got = {r["brand_name"]: r for r in kpis.approx_line_value_quantiles(spark, sf001).collect()}
    for brand, grp in values.groupby("brand"):
        xs = sorted(grp["v"])
        n = len(xs)
        assert got[brand]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = xs[max(0, int((q - 0.01) * n) - 1)]
            hi = xs[min(n - 1, int((q + 0.01) * n))]
            assert lo <= got[brand][col] <= hi


def test_quartiles_are_exact_where_one_value_fills_half_the_rows(spark):
    values = [7.0] * 500 + [float(i) for i in range(-150, 350)] + [None]
    df = spark.createDataFrame([(v, None) for v in values], "a double, b double")
    found = exact_quantiles(df, ["a", "b"], (0.0, 0.25, 0.5, 0.75, 1.0), {"a": 1000, "b": 0}, accuracy=100)
    assert [found["a", q] for q in (0.0, 0.25, 0.5, 0.75, 1.0)] == np.quantile(values[:-1], (0.0, 0.25, 0.5, 0.75, 1.0)).tolist()
    assert ("b", 0.5) not in found


def test_quartiles_are_exact_beside_an_outlier_and_in_many_parts(spark):
    """With one far value nearly all others share a cell; no sketch of a whole part is sent to one task."""
    values = [round(0.37 * i, 2) for i in range(999)] + [1e9]
    df = spark.createDataFrame([(v,) for v in values], "a double").repartition(40)
    found = exact_quantiles(df, ["a"], (0.1, 0.5, 0.99, 1.0), {"a": 1000}, accuracy=50)
    assert [found["a", q] for q in (0.1, 0.5, 0.99, 1.0)] == pytest.approx(np.quantile(values, (0.1, 0.5, 0.99, 1.0)).tolist(), rel=1e-14)


def test_raw_import_equals_file_by_file_simulation(spark, data_dir):
    source = f"{data_dir}/odd"
    raw = pd.DataFrame(
        duckdb_rows(
            source,
            """SELECT source_file, min(extracted_at) AS landed, count(*) AS n,
                      count(*) FILTER (WHERE transaction_id IS NULL OR trim(transaction_id, ' ') = ''
                        OR NOT coalesce(regexp_full_match(trim(invoice_date), '\\d{4}-\\d{2}-\\d{2}')
                                        AND try_strptime(trim(invoice_date), '%Y-%m-%d') IS NOT NULL, false)
                        OR NOT coalesce(regexp_full_match(trim(units), '[+-]?\\d+(\\.\\d+)?'), false)) AS bad
               FROM sales_extract GROUP BY source_file ORDER BY landed, source_file""",
        ),
        columns=["file", "at", "n", "bad"],
    )
    months = duckdb_rows(
        source,
        """SELECT source_file, year(d) * 100 + month(d) AS m, count(*) FROM (
             SELECT source_file, CASE WHEN regexp_full_match(trim(invoice_date), '\\d{4}-\\d{2}-\\d{2}')
                    THEN CAST(try_strptime(trim(invoice_date), '%Y-%m-%d') AS DATE) END AS d FROM sales_extract)
           WHERE d IS NOT NULL GROUP BY 1, 2""",
    )
    per_file: dict[str, dict[int, int]] = {}
    for f, m, c in months:
        per_file.setdefault(f, {})[m] = c
    history: dict[int, int] = {}
    expected = {}
    for f, _, n, bad in raw.itertuples(index=False):
        if bad > 0:
            expected[f] = (bad, None, "refused: invalid rows", 0)
            continue
        mine = per_file.get(f, {})
        overlap = sum(c for m, c in history.items() if mine and min(mine) <= m <= max(mine))
        if overlap > 0:
            expected[f] = (0, overlap, "refused: overlap", 0)
            continue
        expected[f] = (0, overlap, "appended", n)
        for m, c in mine.items():
            history[m] = history.get(m, 0) + c
    got = {r["source_file"]: (r["bad_rows"], r["overlap_rows"], r["status"], r["rows_appended"])
           for r in raw_import(spark, source).collect()}
    assert got == expected
