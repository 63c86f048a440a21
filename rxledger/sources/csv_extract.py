"""Reading monthly sales extracts delivered as CSV.

Every business column is read as text with an explicit schema, so nothing is
guessed and nothing fails on a malformed value; parsing happens later, in the
cleaning rules.  The header must carry the eight required names (any order,
case-sensitive, extra columns allowed).

File order matters (the first line of a repeated id wins), but CSV has no row
index.  Each line's position is rebuilt from where its split starts in the
file and its place inside that split: lines are counted per (file, split)
with one small aggregate, the counts are turned into per-split offsets, and
``file_row = offset + position in split``.  No step sorts a whole file in one
task.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Text exactly as delivered: no trimming of leading or trailing spaces.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Extract header: the eight columns an extract file must carry.
EXTRACT_HEADER = (
    "Transaction_ID",
    "Invoice_Date",
    "SKU_Code",
    "Customer_Code",
    "Units",
    "Gross_Sales_EUR",
    "Discount_EUR",
    "Rebate_EUR",
)

# The same columns as named in the warehouse.
MODEL_NAMES = (
    "transaction_id",
    "invoice_date",
    "sku_code",
    "customer_code",
    "units",
    "gross_sales_eur",
    "discount_eur",
    "rebate_eur",
)


class HeaderError(ValueError):
    """An extract lacks required columns."""


def check_header(columns: list[str], expected=EXTRACT_HEADER) -> None:
    missing = [c for c in expected if c not in columns]
    if missing:
        raise HeaderError(f"Header mismatch, missing columns: {missing}")


def check_header_by_position(columns: list[str], expected=EXTRACT_HEADER) -> None:
    """Stricter import check: the first columns must be the expected ones, in order.

    Names compare trimmed and case-insensitively; the first mismatch is
    reported.  Used where a delivery template fixes the column order.
    """
    for i, want in enumerate(expected):
        got = columns[i] if i < len(columns) else None
        if got is None or got.strip().upper() != want.upper():
            raise HeaderError(f"column {i + 1} is {got!r}, expected {want!r}")


def require_rows(df: DataFrame) -> None:
    """Refuse a batch without any data line."""
    if df.isEmpty():
        raise HeaderError("extract has a header but no lines")


# Sheet headers that do not follow the warehouse names after snake-casing.
HEADER_RENAMES = {"brand": "brand_name", "version": "version_name"}


def snake_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names, then apply the warehouse renames."""
    names = [c.strip().lower() for c in df.columns]
    return df.toDF(*[HEADER_RENAMES.get(n, n) for n in names])


def extract_name(path_col, root: str):
    """The extract's name relative to ``root``; a folder of CSV parts counts as one extract."""
    bare = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root).rstrip("/").lstrip("/")
    rel = F.regexp_extract(path_col, re.escape(bare) + "/(.*)$", 1)
    return F.regexp_replace(rel, "/part-[^/]*$", "")


def _first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a CSV file, or of the largest part of a folder; None where there is none to read."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [(file.getLen(), file.getPath()) for file in (fs.listStatus(at) if fs.exists(at) else ())]
    parts = [(length, part) for length, part in found if re.fullmatch(r"[^_.].*\.csv", part.getName()) and length]
    if not parts:
        return None
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(max(parts, key=lambda part: part[0])[1]), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def read_headers(spark: SparkSession, paths: list[str]) -> dict[str, tuple[str, ...]]:
    """The column names of each delivered file; only first lines are read, several files at a time.

    Files with the same first line have the same columns, so Spark parses one file of each kind.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        lines = pool.map(lambda path: _first_line(spark, path), paths)
        kinds = {path: line or (path,) for path, line in zip(paths, lines)}
        examples = {kind: path for path, kind in kinds.items()}
        headers = pool.map(lambda path: tuple(spark.read.options(**CSV_OPTIONS).csv(path).columns), examples.values())
        of_kind = dict(zip(examples, headers))
    return {path: of_kind[kind] for path, kind in kinds.items()}


def refused_extracts(headers: dict[str, tuple[str, ...]]) -> dict[str, str]:
    """Extracts without a required column, each with what is wrong; the others of the batch can still be loaded."""
    refused = {}
    for extract, header in headers.items():
        try:
            check_header(list(header))
        except HeaderError as error:
            refused[extract] = str(error)
    return refused


def read_extract_csv(
    spark: SparkSession, paths: str | list[str], root: str, headers: dict[str, tuple[str, ...]] | None = None
) -> DataFrame:
    """Read extract CSV files: eight text columns, ``source_file`` and 1-based ``file_row``.

    ``root`` is the inbox folder; ``source_file`` is each file's path below it.
    Every file's header must carry the required names, in any order and with
    any further columns; files with one header are read together.  ``headers``
    are those of ``read_headers``, if they have been read before.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    paths = [paths] if isinstance(paths, str) else list(paths)
    headers = headers or read_headers(spark, paths)
    for path in dict.fromkeys(paths):
        header = headers[path]
        check_header(list(header))
        layouts.setdefault(header, []).append(path)
    raw = None
    for header, alike in layouts.items():
        lines = _read_lines(spark, alike, header)
        raw = lines if raw is None else raw.unionByName(lines)
    return _with_file_rows(raw, root)


def _read_lines(spark: SparkSession, paths: list[str], header: tuple[str, ...]) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in header)
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        # The parts of an extract must have its header too, column for column:
        # another order fails instead of being read misaligned.
        .option("enforceSchema", False)
        .csv(paths)
        .select(
            *[F.col(src).alias(dst) for src, dst in zip(EXTRACT_HEADER, MODEL_NAMES)],
            F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("extracted_at"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )


def _with_file_rows(raw: DataFrame, root: str) -> DataFrame:
    """Name the extract of each line and number its lines, both by the splits they were read from."""
    blocks = raw.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first_pos"))
    blocks = blocks.withColumn("source_file", extract_name(F.col("_block.file_path"), root))
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per split of a part; an extract's parts follow one another by name.
    # So few rows are sent to every task, and no line is moved to meet them.
    offsets = F.broadcast(blocks.select("source_file", "_block", "_offset", "_first_pos"))
    return raw.join(offsets, "_block").select(
        *MODEL_NAMES,
        "source_file",
        (F.col("_offset") + F.col("_pos") - F.col("_first_pos") + 1).alias("file_row"),
        "extracted_at",
    )
