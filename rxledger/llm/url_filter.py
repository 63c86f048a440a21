"""URL filtering by host and path rules, with boosted trees for the URLs that no rule covers.

The trees see only how a URL is written: lengths, depth, digits, entropy,
parameters and statistics of its suffix.  They are trained on the URLs that
the rules judge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path, verdict): a rule covers its host and subdomains where the path starts with its path.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: URLs with a verdict by rule on which the trees are trained, about.
SAMPLE = 20_000

COUNTED = ("length", "host_length", "depth", "labels", "digit_ratio", "hyphens", "entropy", "parameters")
FEATURES = (*COUNTED, "suffix_urls", "suffix_blocked")


def url_host(url: Column) -> Column:
    """The host, A-Z lower-cased; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query, fragment or end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """(rule, verdict) of the longest rule that covers a URL, null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda rule: len(rule[0]) + len(rule[1])):
        covers = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(covers, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the counted features of (url, host, path, ...)."""
    for batch in batches:
        rows = []
        for url, host, path in zip(*(batch.column(i).to_pylist() for i in range(3))):
            data = np.frombuffer((url or "").encode(), np.uint8)
            shares = np.bincount(data, minlength=256)
            shares = shares[shares > 0] / max(1, len(data))
            query = (url or "").partition("?")[2].partition("#")[0]
            digits = int(((data >= 48) & (data <= 57)).sum())
            rows.append(
                (
                    len(data), len(host), path.count("/"), host.count(".") + 1, digits / max(1, len(data)),
                    host.count("-"), float(-(shares * np.log2(shares)).sum()), len(list(filter(None, query.split("&")))),
                )
            )
        counts = np.array(rows, float).reshape(-1, len(COUNTED)).T
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, counts)], names=[*batch.schema.names, *COUNTED])


def judge_urls(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """Allow or block every URL: by the longest rule that covers it, else by boosted trees.

    ``pages`` needs page_id and url.  Returns page_id, host, path, rule (host
    and path of the rule, null if none) and verdict.  A null URL or one without
    ``://`` has no host and path and is judged by the trees like any other.
    Where the rules judge no URLs, or all alike, there is nothing to learn: the
    rest gets that one verdict, or "allow".  An empty table gives no rows.
    """
    named = pages.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "page_id")
    named = named.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    named = named.select("url", "host", "path", "page_id", "found.rule", "found.verdict")
    # The last two names of the host, as one site's hosts are often judged alike.
    named = named.withColumn("suffix", F.substring_index("host", ".", -2))
    counted = named.mapInArrow(_count, ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in named.schema] + [f"{c} double" for c in COUNTED]))
    blocked = F.when(F.col("verdict") == "block", 1.0).when(F.col("verdict") == "allow", 0.0)
    suffixes = named.groupBy(F.col("suffix").alias("of")).agg(
        F.log1p(F.count("*")).alias("suffix_urls"),
        ((F.coalesce(F.sum(blocked), F.lit(0.0)) + 0.5) / (F.count("verdict") + 1)).alias("suffix_blocked"),
    )
    rows = counted.join(suffixes, F.col("suffix") == F.col("of")).withColumn("label", blocked)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).checkpoint()

    labels = dict(rows.where("label is not null").groupBy("label").count().collect())
    judged = ["page_id", "host", "path", "rule"]
    if len(labels) < 2:
        only = "block" if 1.0 in labels else "allow"
        return rows.select(*judged, F.coalesce("verdict", F.lit(only)).alias("verdict"))
    share = min(1.0, SAMPLE / sum(labels.values()))
    picked = rows.where("label is not null").where(F.pmod(F.xxhash64("url", "page_id"), F.lit(1 << 20)) < share * (1 << 20))
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=5).fit(picked.select("features", "label"))
    guess = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return trees.transform(rows).select(*judged, F.coalesce("verdict", guess).alias("verdict"))


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{source}/pages.parquet"))
