"""The customer master with its past, so that a sale counts for the territory of its day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.operators.enrichment import line_net
from rxledger.sources.warehouse import Warehouse

HISTORY = "customer_history"
TRACKED = ("customer_name", "channel", "territory_code", "city")


def apply_delivery(warehouse: Warehouse, delivered: DataFrame, valid_from: dt.date) -> None:
    """Take a delivery of the customer master, valid from a day on, into the stored history.

    A customer who is new or differs from the current version gets a new one,
    and the old version ends the day before.  Customers who are the same, or
    not delivered, keep their version, so a delivery applied twice changes
    nothing.  A delivery for the day on which the current version began
    replaces that version; one for an earlier day is refused.  The history is
    written as a new copy and then switched to.
    """
    columns = ["customer_code", *TRACKED]
    history = warehouse.read(HISTORY)
    newest = history.agg(F.max("valid_from")).first()[0]
    if newest is not None and valid_from < newest:
        raise ValueError(f"a delivery valid from {newest} is stored already, {valid_from} is earlier")
    current = history.where("valid_to IS NULL").select(*columns)
    # Rows compare as a whole, null equal to null.
    changed = delivered.select(*columns).exceptAll(current)
    opened = changed.select(*columns, F.lit(valid_from).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    codes = changed.select("customer_code", F.lit(True).alias("changed"))
    ends = F.col("changed") & F.col("valid_to").isNull()
    past = (
        history.join(codes, "customer_code", "left")
        .where(~F.coalesce(ends & (F.col("valid_from") == F.lit(valid_from)), F.lit(False)))
        .withColumn("valid_to", F.when(ends, F.date_sub(F.lit(valid_from), 1)).otherwise(F.col("valid_to")))
        .select(*history.columns)
    )
    warehouse.overwrite(HISTORY, past.unionByName(opened))


def sales_by_version(history: DataFrame, clean: DataFrame) -> DataFrame:
    """Lines and net sales of each customer version; sales before the first version belong to it.

    Lines are summed per customer and day before they meet the versions, so no
    task holds all lines of a large customer.
    """
    days = clean.groupBy("customer_code", "invoice_date").agg(F.count("*").alias("n"), F.sum(line_net()).alias("net"))
    first = history.groupBy("customer_code").agg(F.min("valid_from").alias("first_from"))
    versions = history.join(first, "customer_code").select(
        "customer_code", "valid_from", "valid_to", "territory_code",
        F.when(F.col("valid_from") != F.col("first_from"), F.col("valid_from")).alias("starts"),
    )
    day = F.col("d.invoice_date")
    held = (F.col("v.starts").isNull() | (day >= F.col("v.starts"))) & (F.col("v.valid_to").isNull() | (day <= F.col("v.valid_to")))
    joined = versions.alias("v").join(days.alias("d"), (F.col("v.customer_code") == F.col("d.customer_code")) & held, "left")
    return joined.groupBy("v.customer_code", "valid_from", "valid_to", "territory_code").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(22,2)").alias("net_sales_eur"),
    )
