"""End-to-end jobs: report refresh and month-end close.

``refresh_report`` recomputes the data behind every visual of the overview
and budget-versus-actual pages for one slicer state and writes each as its
own table, so a dashboard reads small finished tables instead of querying
the facts.

``month_end_close`` runs the monthly routine in order: load the newest
extracts (insert-only), check the loaded tables and reconcile them with the
extracts, close the month, snapshot the rolling forecast and refresh the
reports.  A failed check leaves the month open.  It returns one row per step
with its outcome.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.text import file_month_key
from rxledger.operators import quality, reports
from rxledger.operators.enrichment import actuals_at_plan_grain, line_net
from rxledger.plans.loading import close_calendar, historical_load_into, load_extracts, seed_dimensions
from rxledger.plans.planning import snapshot_forecast
from rxledger.sources.tables import SourceTables, as_sources
from rxledger.sources.warehouse import Warehouse


def report_visuals(
    spark: SparkSession,
    src: SourceTables,
    year: int = reports.REPORT_YEAR,
    months: Sequence[int] | None = None,
    regions: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """The data behind each visual for one slicer state; None selects all months or regions."""
    sliced = (spark, src, year, months, regions)
    all_months = range(1, 13) if months is None else months
    all_regions = [r[0] for r in src.territory_sheet.select("region").distinct().collect()] if regions is None else regions
    return {
        "overview_kpis": reports.overview_kpis(*sliced),
        "monthly_actual_vs_budget": reports.monthly_actual_vs_budget(spark, src, year, regions),
        "sales_by_brand_sku": reports.sales_by_brand_sku(*sliced),
        "region_performance": reports.region_performance(*sliced),
        "variance_status": reports.variance_status(*sliced),
        "bva_kpis": reports.bva_kpis(*sliced),
        "brand_variance": reports.brand_variance(*sliced),
        "brand_measures_sliced": reports.sliced_measures(spark, src, year, all_months, all_regions),
        "slicer_values": reports.slicer_values(spark, src),
    }


def refresh_report(spark: SparkSession, src: SourceTables, out_dir: str, **slicers) -> DataFrame:
    """Write every visual's table under ``out_dir`` and return (visual, rows) read back."""
    parts = []
    for name, df in report_visuals(spark, src, **slicers).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        parts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("visual"), "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_refresh(spark: SparkSession, source: "str | SourceTables", **slicers) -> DataFrame:
    """Load the sources into a new warehouse and refresh every visual from it (2026, all months and regions, by default)."""
    warehouse = Warehouse.scratch(spark, "report")
    historical_load_into(warehouse, as_sources(spark, source))
    return refresh_report(spark, warehouse.tables(), f"{warehouse.root}/report", **slicers)


def _loaded_as_delivered(warehouse: Warehouse, raw: DataFrame, loads: DataFrame) -> tuple[bool, str]:
    """Whether the stored lines and their net sales are those that the extracts brought, and the figures."""
    fact = warehouse.read("fact_sales").agg(F.count(F.lit(1)).alias("rows"), F.sum(line_net()).alias("net")).first()
    rejected, delivered = warehouse.read("quarantine_sales").count(), raw.count()
    load = loads.agg(F.sum("rows_already_present").alias("present"), F.sum("net_sales_loaded").alias("net")).first()
    present = load["present"] or 0
    good = delivered == fact["rows"] + rejected + present and (fact["net"] or 0) == (load["net"] or 0)
    return good, (
        f"{delivered} lines delivered, {fact['rows']} stored + {rejected} quarantined + {present} already present; "
        f"net sales {load['net']} loaded, {fact['net']} stored"
    )


def close_month(
    warehouse: Warehouse, raw: DataFrame, loads: DataFrame, month: int, snapshot_name: str | None = None
) -> list[tuple[str, str, str]]:
    """Check the loaded tables and, only if they are right, close ``month``, snapshot the forecast and refresh reports.

    ``raw`` has all lines of the extracts that filled the warehouse, ``loads``
    the reports of their loads.  Returns (step, status, detail) of each step;
    steps after a failed check are SKIPPED.  The action log keeps the outcome.
    """
    spark, tables = warehouse.spark, warehouse.tables()
    # Lines of the month that is about to close are no fault; later ones are.
    closing = F.when(F.col("month_key") <= month, "Y").otherwise(F.col("is_closed"))
    calendar = tables.calendar_sheet.withColumn("is_closed", closing)
    checked = SourceTables(spark, tables.frames | {"calendar_sheet": calendar}).with_sales(tagged=tables.tagged)
    verdict = quality.dq_verdict(spark, checked, warehouse).first()
    steps = [("data-quality checks", "OK" if verdict["failures"] == 0 else "FAIL", verdict["failing"] or "all checks OK or INFO")]
    balanced, figures = _loaded_as_delivered(warehouse, raw, loads)
    steps.append(("reconciliation", "OK" if balanced else "FAIL", figures))

    faults = [f"{step}: {detail}" for step, status, detail in steps if status == "FAIL"]
    if faults:
        warehouse.log_action("CloseMonth", f"{month} stays open. {'; '.join(faults)}")
        return steps + [(step, "SKIPPED", "a check failed") for step in ("close months", "forecast snapshot", "report refresh")]
    close_calendar(warehouse, month)
    warehouse.log_action("CloseMonth", f"{month} closed")
    steps.append(("close months", "OK", f"closed through {month}"))
    name = snapshot_name or f"FC {month // 100}-M{month % 100:02d}"
    snapshot = snapshot_forecast(warehouse, actuals_at_plan_grain(spark, tables), name, month)
    steps.append(("forecast snapshot", "OK", f"{name}: {snapshot.count()} rows, cutoff {month}"))
    refreshed = refresh_report(spark, warehouse.tables(), f"{warehouse.root}/report", year=month // 100).count()
    steps.append(("report refresh", "OK", f"{refreshed} visuals refreshed"))
    return steps


def month_end_close(
    spark: SparkSession, source: "str | SourceTables", snapshot_name: str | None = None
) -> DataFrame:
    """Close the newest month end to end and report each step.

    The history (files named for earlier months) is loaded first, then the
    newest month's extracts as the month-end batch, which stays open until the
    loaded tables pass their checks.
    """
    src = as_sources(spark, source)
    warehouse = Warehouse.scratch(spark, "month-end")
    seed_dimensions(warehouse, src)
    warehouse.overwrite("fact_plan", src.plan_sheet.withColumnRenamed("version", "version_name"))
    warehouse.overwrite("fact_market", src.market_sheet.withColumnRenamed("brand", "brand_name"))

    raw = src.sales_extract.withColumn("_fm", file_month_key("source_file"))
    newest = raw.agg(F.max("_fm")).first()[0]
    history = load_extracts(warehouse, raw.where(F.col("_fm") < newest).drop("_fm"), close=False)
    # A line with a later date in an old file must not close the month that is still to be checked.
    close_calendar(warehouse, newest - 1 if newest % 100 > 1 else newest - 89)
    h = history.agg(F.sum("rows_loaded"), F.count(F.lit(1))).first()
    steps = [("load history", "OK", f"{h[1]} files, {h[0] or 0} lines loaded")]
    batch = load_extracts(warehouse, raw.where(F.col("_fm") == newest).drop("_fm"), close=False)
    b = batch.agg(F.sum("rows_loaded"), F.sum("rows_already_present"), F.sum("rows_quarantined")).first()
    steps.append(("load newest extracts", "OK", f"month {newest}: {b[0]} loaded, {b[1]} already present, {b[2]} quarantined"))
    steps += close_month(warehouse, src.sales_extract, history.unionByName(batch), newest, snapshot_name)
    return spark.createDataFrame(
        [(i + 1, s, st, d) for i, (s, st, d) in enumerate(steps)], "step_no int, step string, status string, detail string"
    )
