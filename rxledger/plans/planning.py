"""Plan versions: rolling forecast snapshots and plan imports.

A forecast snapshot copies the latest forecast version under a new name,
freezing the months up to a cutoff to actuals (0 where a cell sold nothing)
and keeping the forecast for later months.  Only the source version's cells
are kept; actuals in cells the forecast does not plan are not added.

Versions live in ``dim_version``; the latest forecast is the ``Forecast``
version with the highest cutoff month.  Registering a version rewrites the
version table as a new copy, then switches to it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.operators.enrichment import ENRICHED_LINES_CTE
from rxledger.operators.enrichment import PLAN_GRAIN, actuals_at_plan_grain
from rxledger.sources.tables import SourceTables, as_sources
from rxledger.sources.warehouse import Warehouse, schema_of

log = logging.getLogger(__name__)

SNAPSHOT_COLUMNS = ("version_name", *PLAN_GRAIN, "units", "net_sales_eur")
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("version_name", T.StringType()),
        T.StructField("month_key", T.IntegerType()),
        T.StructField("sku_code", T.StringType()),
        T.StructField("territory_code", T.StringType()),
        T.StructField("units", T.LongType()),
        T.StructField("net_sales_eur", T.DecimalType(22, 2)),
    ]
)


def name_taken(versions: DataFrame, name: str) -> bool:
    """True when ``name`` is empty or already used, case ignored."""
    if not name or not name.strip():
        return True
    return versions.where(F.upper("version_name") == name.upper()).limit(1).count() > 0


def latest_forecast(versions: DataFrame) -> str | None:
    """The ``Forecast`` version with the highest cutoff month."""
    row = versions.where(F.col("version_type") == "Forecast").agg(
        F.max_by("version_name", F.struct("cutoff_month", "version_name"))
    ).first()
    return row[0] if row else None


def snapshot_forecast(warehouse: Warehouse, actuals: DataFrame, new_name: str, cutoff: int) -> DataFrame:
    """Create version ``new_name`` from the latest forecast, frozen to actuals up to ``cutoff``.

    ``actuals`` holds units and net sales at plan grain.  Refuses an empty or
    existing name (case ignored) by returning no rows and writing nothing.
    Otherwise registers the version (its plan year from the cutoff), makes it
    the latest, appends its rows to ``fact_plan`` and logs the action.
    """
    spark = warehouse.spark
    versions = warehouse.read("dim_version")
    if name_taken(versions, new_name):
        log.warning("snapshot refused: version name %r is empty or exists", new_name)
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    source = latest_forecast(versions)
    if source is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    plan = warehouse.read("fact_plan").where(F.col("version_name") == source)
    act = actuals.select(
        *PLAN_GRAIN, F.col("units").alias("_a_units"), F.col("net_sales_eur").alias("_a_net")
    )
    frozen = F.col("month_key") <= cutoff
    rows = plan.join(act, list(PLAN_GRAIN), "left").select(
        F.lit(new_name).alias("version_name"),
        *PLAN_GRAIN,
        F.when(frozen, F.coalesce(F.col("_a_units").cast("bigint"), F.lit(0).cast("bigint")))
        .otherwise(F.col("units").cast("bigint"))
        .alias("units"),
        F.when(frozen, F.coalesce(F.col("_a_net").cast("decimal(22,2)"), F.lit(0).cast("decimal(22,2)")))
        .otherwise(F.col("net_sales_eur").cast("decimal(22,2)"))
        .alias("net_sales_eur"),
    )
    path = f"{warehouse.root}/_staging/snapshot-{new_name.replace(' ', '_')}"
    rows.write.mode("overwrite").parquet(path)
    staged = spark.read.parquet(path)
    registered = spark.createDataFrame(
        [(new_name, "Forecast", cutoff // 100, cutoff)], schema_of("dim_version")
    )
    append_plan(warehouse, staged, new_name)
    warehouse.append("dim_version", registered)
    n = staged.count()
    warehouse.log_action("SnapshotForecastVersion", f"{new_name} from {source}: {n} rows, cutoff {cutoff}")
    return staged


def append_plan(warehouse: Warehouse, rows: DataFrame, name: str) -> None:
    """Store the rows of a version that is registered next, in place of any that a stopped run has left."""
    warehouse.replace_partitions("fact_plan", rows.withColumn("version_name", F.lit(name)))


def _planning_warehouse(spark: SparkSession, src: SourceTables, label: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark, label)
    warehouse.overwrite("dim_version", src.version_sheet)
    warehouse.overwrite("fact_plan", src.plan_sheet.withColumnRenamed("version", "version_name"))
    return warehouse


def forecast_snapshot(
    spark: SparkSession, source: "str | SourceTables", new_name: str = "FC 2026-Q3", cutoff: int = 202609
) -> DataFrame:
    """Snapshot the latest forecast as ``new_name``, months up to ``cutoff`` frozen to actuals."""
    src = as_sources(spark, source)
    warehouse = _planning_warehouse(spark, src, "snapshot")
    actuals = _stage_actuals(warehouse, src)
    return snapshot_forecast(warehouse, actuals, new_name, cutoff)


def _stage_actuals(warehouse: Warehouse, src: SourceTables) -> DataFrame:
    path = f"{warehouse.root}/_staging/actuals"
    actuals_at_plan_grain(warehouse.spark, src).write.mode("overwrite").parquet(path)
    return warehouse.spark.read.parquet(path)


# Rolling chain: (new version, cutoff), each made from the one before.
ROLLING_STEPS = (("FC 2026-M07", 202607), ("FC 2026-M08", 202608), ("FC 2026-M09", 202609))


def rolling_forecast_chain(
    spark: SparkSession, source: "str | SourceTables", steps=ROLLING_STEPS
) -> DataFrame:
    """Roll the forecast month by month; each snapshot starts from the one before it."""
    src = as_sources(spark, source)
    warehouse = _planning_warehouse(spark, src, "rolling")
    actuals = _stage_actuals(warehouse, src)
    made = [snapshot_forecast(warehouse, actuals, name, cutoff) for name, cutoff in steps]
    out = made[0]
    for m in made[1:]:
        out = out.unionByName(m)
    return out


# ------------------------------------------------------------ plan import
PLAN_FILE_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("month_key", T.IntegerType()),
        T.StructField("sku_code", T.StringType()),
        T.StructField("territory_code", T.StringType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("net_sales_eur", T.DecimalType(12, 2)),
    ]
)


def import_plan_version(
    warehouse: Warehouse,
    path: str,
    products: DataFrame,
    territories: DataFrame,
    calendar: DataFrame,
    version_type: str = "Forecast",
) -> DataFrame:
    """Import one plan version from a CSV file (header, explicit schema).

    A row is rejected when its product, territory or month is unknown, or its
    (month, product, territory) occurs more than once in the file (every copy
    is rejected); all rows are rejected when the version name already exists
    (case ignored).  Accepted rows are appended to ``fact_plan`` and the
    version is registered; rejected rows are written with their reason.
    Returns one summary row.
    """
    spark = warehouse.spark
    rows = spark.read.schema(PLAN_FILE_SCHEMA).option("header", True).csv(path)
    names = rows.select("version").distinct().collect()
    if len(names) > 1:
        raise ValueError(f"a plan file holds one version, this one has {len(names)}")
    name = names[0][0] if names else ""
    exists = name_taken(warehouse.read("dim_version"), name)
    cell = list(PLAN_GRAIN)
    counts = rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("_copies"))
    checked = (
        rows.join(counts, cell, "left")
        .join(products.select("sku_code").distinct().withColumn("_p", F.lit(1)), "sku_code", "left")
        .join(territories.select("territory_code").distinct().withColumn("_t", F.lit(1)), "territory_code", "left")
        .join(calendar.select("month_key").distinct().withColumn("_m", F.lit(1)), "month_key", "left")
    )
    reason = (
        F.when(F.lit(exists), "version exists")
        .when(F.col("_p").isNull(), "sku not in dim_product")
        .when(F.col("_t").isNull(), "territory not in dim_territory")
        .when(F.col("_m").isNull(), "month not in dim_calendar")
        .when(F.col("_copies") > 1, "duplicate plan cell")
    )
    staged_path = f"{warehouse.root}/_staging/plan-import"
    checked.withColumn("reason", reason).drop("_copies", "_p", "_t", "_m").write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    summary = staged.agg(
        F.count(F.lit(1)).alias("rows_offered"),
        F.count_if(F.col("reason").isNull()).alias("rows_accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
    ).first()
    accepted = summary["rows_accepted"]
    if accepted > 0:
        plan_year = staged.agg(F.min("month_key")).first()[0] // 100
        append_plan(warehouse, staged.where(F.col("reason").isNull()).withColumnRenamed("version", "version_name"), name)
        warehouse.append("dim_version", spark.createDataFrame([(name, version_type, plan_year, None)], schema_of("dim_version")))
    staged.where(F.col("reason").isNotNull()).write.mode("append").parquet(f"{warehouse.root}/plan_rejects")
    warehouse.log_action("ImportPlanVersion", f"{name}: {accepted} accepted, {summary['rows_rejected']} rejected")
    return spark.createDataFrame(
        [(name, summary["rows_offered"], accepted, summary["rows_rejected"], accepted > 0)],
        "version_name string, rows_offered bigint, rows_accepted bigint, rows_rejected bigint, registered boolean",
    )


def planning_warehouse_for_import(spark: SparkSession, source: "str | SourceTables") -> tuple[Warehouse, SourceTables]:
    """A new warehouse holding the versions and plans of ``source``, ready for an import."""
    src = as_sources(spark, source)
    return _planning_warehouse(spark, src, "plan-import"), src


# ----------------------------------------------------------------- checks
# SQL (DuckDB dialect) for snapshots made from the latest forecast, used by
# the tests as an independent check.
def _snapshot_sql(steps: tuple[tuple[str, int], ...]) -> str:
    values = ", ".join(f"('{name}', {cutoff})" for name, cutoff in steps)
    return ENRICHED_LINES_CTE + f"""
, src AS (SELECT version_name FROM version_sheet WHERE version_type = 'Forecast'
          ORDER BY cutoff_month DESC NULLS LAST, version_name DESC LIMIT 1)
, steps(version_name, cutoff) AS (VALUES {values})
SELECT s.version_name, p.month_key, p.sku_code, p.territory_code,
       CASE WHEN p.month_key <= s.cutoff THEN coalesce(a.units, 0) ELSE CAST(p.units AS BIGINT) END AS units,
       CAST(CASE WHEN p.month_key <= s.cutoff THEN coalesce(a.net_sales_eur, 0) ELSE p.net_sales_eur END
            AS DECIMAL(22,2)) AS net_sales_eur
FROM plan_sheet p JOIN src ON p.version = src.version_name CROSS JOIN steps s
LEFT JOIN actuals a ON a.month_key = p.month_key AND a.sku_code = p.sku_code AND a.territory_code = p.territory_code
"""


FORECAST_SNAPSHOT_SQL = _snapshot_sql((("FC 2026-Q3", 202609),))
ROLLING_FORECAST_CHAIN_SQL = _snapshot_sql(ROLLING_STEPS)
