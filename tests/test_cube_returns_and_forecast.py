"""The measure cube, origins of returns and the demand forecast.  Small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import assert_same_rows, duckdb_rows
from rxledger.operators.audits import RETURN_ORIGINS_SQL, origins_of_returns, return_origins
from rxledger.operators.enrichment import SALES_ENRICHED_SQL
from rxledger.operators.forecasting import demand_forecast
from rxledger.plans.cube import MEASURE_CUBE_SQL, measure_cube
from rxledger.sources.tables import SourceTables


def test_cube_matches_sql(spark, sf001):
    rows = [tuple(row) for row in measure_cube(spark, sf001).collect()]
    assert_same_rows(rows, duckdb_rows(sf001, MEASURE_CUBE_SQL))
    assert len(rows) > 1_000


def test_return_origins_match_sql(spark, sf001):
    assert_same_rows([tuple(row) for row in return_origins(spark, sf001).collect()], duckdb_rows(sf001, RETURN_ORIGINS_SQL))


def test_returns_take_the_latest_large_enough_purchase(spark):
    def line(tid, day, units, customer="C1"):
        return (tid, dt.date(2026, 1, day), "A1", customer, units)

    sales = [line("S1", 1, 9), line("S2", 3, 2), line("S3", 3, 5), line("S4", 3, 5), line("S5", 8, 9), line("S6", 3, 9, "C2")]
    returns = [line("R1", 4, -5), line("R2", 4, -6), line("R3", 3, -1), line("R4", 4, -10), line("R5", 4, -5), line("R6", 2, -1, "C2")]
    rows = spark.createDataFrame(sales + returns, "transaction_id string, invoice_date date, sku_code string, customer_code string, units int")
    found = {row[0]: tuple(row[3:]) for row in origins_of_returns(rows).collect()}
    assert found == {"R1": ("S4", 1), "R2": ("S1", 3), "R3": ("S4", 0), "R4": (None, None), "R5": ("S4", 1), "R6": (None, None)}


def test_forecast_beats_last_year_and_ignores_later_sales(spark, sf001):
    src = SourceTables.read(spark, sf001)
    enriched = src.enriched.select("brand_name", "region", "month_key", "units").checkpoint()
    rows = {tuple(row[:4]): tuple(row[4:]) for row in demand_forecast(spark, src.with_sales(enriched=enriched)).collect()}
    sold = {tuple(row[:3]): row[3] for row in duckdb_rows(sf001, f"SELECT brand_name, region, month_key, sum(units) FROM ({SALES_ENRICHED_SQL}) GROUP BY ALL")}
    tested = {key[:3]: row for key, row in rows.items() if key[3] == "backtest"}
    assert {key[2] for key in tested} == set(range(202603, 202609)) and {key[2] for key in rows if key[3] == "forecast"} == set(range(202609, 202613))
    assert len(tested) == 12 * 6 * 6 and all(row[0] == sold.get(key, 0) and row[1] >= 0 for key, row in tested.items())
    error = sum(abs(row[0] - row[1]) for row in tested.values())
    assert error < sum(abs(row[0] - sold.get((*key[:2], key[2] - 100), 0)) for key, row in tested.items())

    later = enriched.withColumn("units", F.when(F.col("month_key") >= 202603, F.col("units") * 7).otherwise(F.col("units")))
    again = {tuple(row[:4]): tuple(row[4:]) for row in demand_forecast(spark, src.with_sales(enriched=later)).collect()}
    assert all(again[key][1] == row[1] for key, row in rows.items() if key[3] == "backtest")
    assert any(again[key][1] != row[1] for key, row in rows.items() if key[3] == "forecast")
