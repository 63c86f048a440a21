"""The eight source datasets and the frames derived from them.

``SourceTables`` bundles the raw sheets as DataFrames.  Derived frames (the
tagged sales lines, the clean fact, the enriched view) are built lazily and
memoised on the object, so one job that needs them several times shares one
logical plan instead of re-deriving it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Source datasets, in the order they are described to users.
SOURCE_TABLES = (
    "sales_extract",
    "customer_sheet",
    "territory_sheet",
    "product_sheet",
    "calendar_sheet",
    "version_sheet",
    "plan_sheet",
    "market_sheet",
)


@dataclass
class SourceTables:
    """The source datasets of one reporting scope, as DataFrames."""

    spark: SparkSession
    frames: dict[str, DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "SourceTables":
        """Source datasets at ``<source_dir>/<name>.parquet``, each read on first use."""
        return cls(spark, _LazyFrames(spark, source_dir.rstrip("/")))

    def __getattr__(self, name: str) -> DataFrame:
        frames = self.__dict__.get("frames", {})
        if name in SOURCE_TABLES or name in frames:
            return frames[name]
        raise AttributeError(name)

    def small(self, name: str, *cols: str) -> DataFrame:
        """A dimension projected to ``cols`` (column pruning reaches the scan)."""
        df = self.frames[name]
        return df.select(*cols) if cols else df

    def keys(self, name: str, col: str) -> DataFrame:
        """Distinct non-null values of one dimension column."""
        return self.frames[name].select(col).where(F.col(col).isNotNull()).distinct()

    def materialise_lines(self) -> "SourceTables":
        """Compute the tagged lines once for jobs that read them many times.

        Uses a reliable checkpoint (the shared ``spark.checkpoint.dir``), which
        also cuts the lineage so a lost executor recomputes nothing upstream.
        """
        if not (self.__dict__.get("_lines_materialised") or self.__dict__.get("_materialised")):
            self.__dict__["tagged_as_delivered"] = self.tagged_as_delivered.checkpoint()
            for derived in ("tagged", "clean", "enriched"):
                self.__dict__.pop(derived, None)
            self.__dict__["_lines_materialised"] = True
        return self

    def materialise(self) -> "SourceTables":
        """Compute the tagged and the enriched lines once, for jobs that read both many times."""
        if not self.__dict__.get("_materialised"):
            self.materialise_lines()
            self.__dict__["enriched"] = self.enriched.checkpoint()
            self.__dict__["_materialised"] = True
        return self

    def with_sales(self, **derived: DataFrame) -> "SourceTables":
        """These tables with finished sales lines (``tagged``, ``clean`` or ``enriched``) instead of an extract."""
        return self._finished(self.frames, derived)

    def _finished(self, frames: dict[str, DataFrame], derived: dict[str, DataFrame]) -> "SourceTables":
        tables = SourceTables(self.spark, frames)
        tables.__dict__.update(derived, _materialised=True)
        return tables

    def sliced(
        self, year: int, months: Sequence[int] | None = None, regions: Sequence[str] | None = None
    ) -> "SourceTables":
        """The tables as seen through slicers: months 1 to 12 of ``year``, and regions; None leaves a slicer open.

        Month and region reach sales (by the customer's territory), plans and
        market data (by their own); other tables stay whole.
        """
        if months is None and regions is None:
            return self
        frames = {name: self.frames[name] for name in SOURCE_TABLES if name != "sales_extract"}
        sales = self.enriched
        if months is not None:
            picked = F.col("month_key").isin([year * 100 + month for month in months])
            sales = sales.where(picked)
            frames |= {name: frames[name].where(picked) for name in ("plan_sheet", "market_sheet")}
        if regions is not None:
            picked = F.col("region").isin(list(regions))
            sales = sales.where(picked)
            territories = frames["territory_sheet"].where(picked).select("territory_code")
            for name in ("plan_sheet", "market_sheet"):
                frames[name] = frames[name].join(territories, "territory_code", "left_semi")
        return self._finished(frames, {"enriched": sales})

    # Derived frames.  Imports are local to keep the module graph acyclic.
    @cached_property
    def tagged_as_delivered(self) -> DataFrame:
        """Tagged lines; rejected ones with their values as they came, in ``delivered``."""
        from rxledger.operators.cleaning import clean_and_quarantine_of

        return clean_and_quarantine_of(self, keep_delivered=True)

    @cached_property
    def tagged(self) -> DataFrame:
        return self.tagged_as_delivered.drop("delivered")

    @cached_property
    def clean(self) -> DataFrame:
        return self.tagged.where(F.col("reason").isNull()).drop("reason")

    @cached_property
    def enriched(self) -> DataFrame:
        from rxledger.operators.enrichment import sales_enriched_of

        return sales_enriched_of(self)


# Sources that grow with the business (the rest are masters and plans).
FACT_SOURCES = ("sales_extract",)


def spread(df: DataFrame, keys: tuple[str, ...] = ("source_file", "file_row")) -> DataFrame:
    """Hash-partition a scan that would leave half of the cluster's cores idle, or more.

    A large file written as one row group is read by a single task, and every
    per-line expression before the first shuffle would run there.  Hashing on
    the line's identity spreads it evenly and, unlike a round-robin split,
    needs no sort to stay deterministic when a task is retried.  It moves every
    line each time the frame is read, far more than a few idle cores are worth:
    a scan that keeps most of them busy is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() <= cores:
        return df.repartition(cores, *keys)
    return df


class _LazyFrames(dict):
    """``name -> DataFrame`` that reads ``<base>/<name>.parquet`` on first access."""

    def __init__(self, spark: SparkSession, base: str):
        super().__init__()
        self._spark = spark
        self._base = base

    def __missing__(self, name: str) -> DataFrame:
        if name not in SOURCE_TABLES:
            raise KeyError(name)
        df = self._spark.read.parquet(f"{self._base}/{name}.parquet")
        if name in FACT_SOURCES:
            df = spread(df)
        self[name] = df
        return df


def as_sources(spark: SparkSession, source: "str | SourceTables") -> SourceTables:
    """Accept a directory of source tables or an already built ``SourceTables``."""
    if isinstance(source, SourceTables):
        return source
    return SourceTables.read(spark, source)
