"""Realigned territories, one plan version, and planted constraint violations.  Small rows are made up for the tests."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duckdb_rows
from rxledger.operators.quality import constraint_violations
from rxledger.operators.reports import plan_net_sales
from rxledger.plans.realignment import TERRITORY_REALIGNMENT_SQL, leave_vacant_territories, territory_realignment


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restated_sales_match_sql_and_keep_their_total(spark, data_dir, scale):
    rows = [tuple(row) for row in territory_realignment(spark, f"{data_dir}/{scale}").collect()]
    assert_same_rows(rows, duckdb_rows(f"{data_dir}/{scale}", TERRITORY_REALIGNMENT_SQL))
    before, after = (sum(row[i] for row in rows) for i in (3, 5))
    assert before == after and sum(row[2] for row in rows) == sum(row[4] for row in rows) > 0


def test_customers_leave_vacant_territories_once(spark):
    territories = spark.createDataFrame(
        [("T1", "X", None), ("T2", "X", "Ann"), ("T3", "X", "Bo"), ("T4", "Y", None)],
        "territory_code string, country string, sales_rep string",
    )
    customers = spark.createDataFrame([("C1", "T1"), ("C2", "T3"), ("C3", "T4")], "customer_code string, territory_code string")
    once = leave_vacant_territories(customers, territories)
    assert dict(once.collect()) == {"C1": "T2", "C2": "T3", "C3": "T4"}
    assert dict(leave_vacant_territories(once, territories).collect()) == dict(once.collect())


def test_one_plan_version(spark, sf001):
    sql = """SELECT region, month_key, CAST(sum(net_sales_eur) AS DOUBLE) FROM plan_sheet JOIN territory_sheet USING (territory_code)
             WHERE version = 'Budget 2025' GROUP BY region, month_key"""
    assert_same_rows([tuple(row) for row in plan_net_sales(spark, sf001, "Budget 2025").collect()], duckdb_rows(sf001, sql))


def test_each_planted_violation_is_counted(spark):
    brands = spark.createDataFrame([("A", "Heart"), ("A", "Heart"), ("B" * 31, None)], "brand_name string, therapeutic_area string")
    products = spark.createDataFrame(
        [("S1", "A", "99999999.99"), ("S2", "gone", "100000000.00"), ("S3", "gone", None)],
        "sku_code string, brand_name string, list_price_eur string",
    ).selectExpr("sku_code", "brand_name", "CAST(list_price_eur AS DECIMAL(12,2)) AS list_price_eur")
    found = {(r.table_name, r.rule, r.column_name): r.violations for r in constraint_violations({"dim_brand": brands, "dim_product": products}).collect()}
    broken = {key: n for key, n in found.items() if n and key[2] != "list_price_eur" or key[1] == "decimal_range"}
    assert broken == {
        ("dim_brand", "primary_key", "brand_name"): 1,
        ("dim_brand", "not_null", "therapeutic_area"): 1,
        ("dim_brand", "max_length", "brand_name"): 1,
        ("dim_product", "foreign_key", "brand_name->dim_brand.brand_name"): 2,
        ("dim_product", "decimal_range", "list_price_eur"): 1,
    }
