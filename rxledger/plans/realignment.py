"""Moving customers to other territories, and what that does to past sales.

A sale belongs to its customer's current territory, so a changed customer
master restates the past.  Stored sales lines never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators.enrichment import ENRICHED_LINES_CTE
from rxledger.sources.tables import SourceTables, as_sources
from rxledger.sources.warehouse import Warehouse


def leave_vacant_territories(customers: DataFrame, territories: DataFrame) -> DataFrame:
    """``customers`` with those of vacant territories moved to a staffed one of the same country.

    A territory is vacant without a ``sales_rep``.  Its customers go to the
    staffed territory with the lowest code; where the country has none, they
    stay.  Applied again, it changes nothing.
    """
    staffed = territories.where("sales_rep IS NOT NULL").groupBy("country").agg(F.min("territory_code").alias("new_code"))
    moves = territories.where("sales_rep IS NULL").join(staffed, "country").select("territory_code", "new_code")
    return customers.join(moves, "territory_code", "left").select(
        *[F.coalesce("new_code", c).alias(c) if c == "territory_code" else F.col(c) for c in customers.columns]
    )


def restated_sales(src: SourceTables, changed: DataFrame) -> DataFrame:
    """Lines and net sales per territory and year under the master of ``src`` and under the ``changed`` one.

    Sales are summed per customer before they meet the changed master, so the
    lines are read once and only the sums are shuffled.
    """
    sums = src.enriched.groupBy("customer_code", "territory_code", "year").agg(
        F.count("*").alias("lines"), F.sum("net_sales_eur").alias("net")
    )
    moved = changed.select("customer_code", F.col("territory_code").alias("new_code"))
    none, zero = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(28,2)")

    def side(code: str, *values):
        names = ("territory_code", "lines_before", "net_before", "lines_after", "net_after")
        return F.struct(*[value.alias(name) for name, value in zip(names, (F.col(code), *values))])

    lines, net = F.col("lines"), F.col("net").cast("decimal(28,2)")
    both = sums.join(moved, "customer_code").select(
        "year", F.inline(F.array(side("territory_code", lines, net, none, zero), side("new_code", none, zero, lines, net)))
    )
    total = lambda name: F.sum(name).cast("decimal(22,2)")
    return both.groupBy("territory_code", "year").agg(
        F.sum("lines_before").alias("lines_before"),
        total("net_before").alias("net_sales_before"),
        F.sum("lines_after").alias("lines_after"),
        total("net_after").alias("net_sales_after"),
    )


def territory_realignment(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Move the customers of vacant territories, store the changed master and restate past sales per territory."""
    src = as_sources(spark, source)
    warehouse = Warehouse.scratch(spark, "realignment")
    warehouse.overwrite("dim_customer", src.customer_sheet)
    warehouse.overwrite("dim_customer", leave_vacant_territories(warehouse.read("dim_customer"), src.territory_sheet))
    return restated_sales(src, warehouse.read("dim_customer"))


TERRITORY_REALIGNMENT_SQL = ENRICHED_LINES_CTE + """
, moved AS (
  SELECT c.customer_code, coalesce(
    CASE WHEN t.sales_rep IS NULL
         THEN (SELECT min(s.territory_code) FROM territory_sheet s WHERE s.country = t.country AND s.sales_rep IS NOT NULL) END,
    c.territory_code) AS new_code
  FROM customer_sheet c JOIN territory_sheet t USING (territory_code)),
sides AS (
  SELECT territory_code, year, 1 AS b, net_sales_eur AS nb, 0 AS a, 0 AS na FROM enriched
  UNION ALL SELECT m.new_code, e.year, 0, 0, 1, e.net_sales_eur FROM enriched e JOIN moved m USING (customer_code))
SELECT territory_code, year, CAST(sum(b) AS BIGINT) AS lines_before, CAST(sum(nb) AS DECIMAL(22,2)) AS net_sales_before,
       CAST(sum(a) AS BIGINT) AS lines_after, CAST(sum(na) AS DECIMAL(22,2)) AS net_sales_after
FROM sides GROUP BY territory_code, year
"""
