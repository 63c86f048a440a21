"""Mixing sources to target weights along a curriculum that changes over time.

Every source has a weight schedule over training time.  Its integral is the
share of the source's words that are due by then, so inverting it gives every
document its training position, and a range sort by position gives the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.tables import running_total

#: Base weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and how often a document may be taken at most.
SHARE, EPOCHS = 1.5, 2
#: A source's last document is taken whole or left out if its words then miss the target by this share at most.
MISS = 0.01
#: Targets of at most so many sources are broadcast to the documents.
FEW_SOURCES = 100_000

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, epochs: int = EPOCHS) -> DataFrame:
    """(source, source_size, target, nth): words to take from each source (source, source_size).

    Sources weigh ``weights`` in order of their names by code point, null last,
    and share ``share`` of all words.  A target stops at ``epochs`` times its
    source's size; the excess is shared among the others by weight until none
    is above.
    """
    named = sizes.withColumn("one", F.lit(1)).withColumn("unnamed", F.col("source").isNull())
    ranked = running_total(named, [F.col("unnamed"), F.col("source")], "one", "nth").drop("one", "unnamed")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("nth") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight.cast("double")).withColumn("most", epochs * F.col("source_size")).checkpoint()
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, None  # words per unit of weight; sources below it take all they may
    while True:
        full = F.col("most") < F.lit(level) * F.col("weight")
        n, taken, free = ranked.agg(
            F.count(F.when(full, 1)), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if n == capped or not free:
            break
        capped, level = n, (total - (taken or 0)) / free
    return ranked.select(
        "source", "source_size", F.least(F.col("most").cast("double"), F.lit(level) * F.col("weight")).alias("target"), "nth"
    )


def training_time(done: Column, nth: Column) -> Column:
    """When a share ``done`` of a source's words is due, from 0 to 1.

    Weights change linearly: the first source starts at 1.5 times its average
    weight and ends at half of it, the second keeps its weight, the third rises
    as the first falls, and so on.  ``done`` is the weight's integral
    (1 + slope / 2) t - slope t^2 / 2, solved for t.
    """
    slope = (1 - nth % 3).cast("double")
    start = 1 + slope / 2
    root = F.sqrt(F.greatest(start * start - 2 * slope * done, F.lit(0.0)))
    return F.when(slope == 0, done).otherwise((start - root) / F.when(slope != 0, slope))


def mix_documents(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, epochs: int = EPOCHS) -> DataFrame:
    """Decide how often each document is taken, and when.

    ``docs`` needs doc_id, text and source.  Returns one row per document:
    doc_id, size (words), source_size, target (of its source), taken (words
    taken, repeats counted), repeats, last_words (words of the last repeat),
    positions (training time of each repeat, 0 to 1) and code (a hash of the
    text, which tells rows of one doc_id apart).  A source's words lie one after
    another in an order given by hash; whole rounds of it are taken, then documents
    up to the target.  The document that reaches over the target is taken whole
    or left out, whichever is nearer; only where both miss the target by more
    than MISS is it taken in part.  Null texts have no words and are never taken
    beyond their whole rounds; a null source is a source of its own.  The result depends on the rows only, not on their order.
    An empty table gives no rows.
    """
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("code"),
    )
    ordered = running_total(
        sized.withColumn("hash", F.xxhash64("doc_id", "code")),
        [F.col("source"), F.col("hash"), F.col("doc_id"), F.col("code")],
        "size",
        "before",
    )
    sources = ordered.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("before").alias("first"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, epochs)
    targets = targets.join(sources.select(F.col("source").alias("of"), "first"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    targets = targets.withColumnRenamed("source", "of").checkpoint()
    if targets.count() <= FEW_SOURCES:  # then a source with most of the documents needs no shuffle
        targets = F.broadcast(targets)
    placed = ordered.join(targets, F.col("source").eqNullSafe(F.col("of")), "left")
    into = F.col("before") - F.col("first")  # words of the source before this document
    rounds = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0)))
    rest = F.col("target") - rounds * F.col("source_size")
    wanted = F.greatest(F.lit(0), F.least(F.col("size"), F.round(rest) - into))
    whole = F.when(2 * wanted >= F.col("size"), F.col("size")).otherwise(F.lit(0))
    more = F.when(F.abs(whole - wanted) <= MISS * F.col("target"), whole).otherwise(wanted).cast("long")
    placed = placed.withColumn("last_words", F.when(more > 0, more).when(rounds > 0, F.col("size")).otherwise(F.lit(0)))
    placed = placed.withColumn("taken", rounds * F.col("size") + more)
    placed = placed.withColumn("repeats", (rounds + (more > 0).cast("int")).cast("int"))
    due = lambda k: F.least((k * F.col("source_size") + into) / F.col("target"), F.lit(1.0))
    return placed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "repeats",
        "last_words",
        F.when(F.col("repeats") > 0, F.transform(F.sequence(F.lit(0), F.col("repeats") - 1), lambda k: training_time(due(k), F.col("nth"))))
        .otherwise(F.array().cast("array<double>"))
        .alias("positions"),
        "code",
    )


def in_training_order(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, repeats included, range-sorted by training time, with their own columns only.

    Other columns of ``docs`` may have any name and stay as they are.
    """
    plan = mix_documents(docs, **options).where("repeats > 0")
    # Rows alike in id and text are taken alike.
    plan = plan.groupBy("doc_id", "code").agg(
        F.max("positions").alias("positions"), F.max("last_words").alias("last"), F.max("size").alias("size")
    )
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("text").alias("text_code"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("text_code") == F.col("code"))
    taken = keyed.join(plan, same).select("doc", "doc_id", "positions", "last", "size", F.posexplode("positions").alias("nth", "time"))
    in_part = (F.col("nth") == F.size("positions") - 1) & (F.col("last") < F.col("size"))
    spaced = F.regexp_extract_all("doc.text", F.lit(rf"([\x20\x09-\x0D]*{WORDS})"))  # line breaks stay
    first_words = F.array_join(F.slice(spaced, F.lit(1), F.col("last").cast("int")), "")
    taken = taken.withColumn("text", F.when(in_part, first_words).otherwise(F.col("doc.text")))
    changed = {"text": F.col("text"), "n_chars": F.when(in_part, F.length("text").cast("long")).otherwise(F.col("doc.n_chars"))}
    columns = [changed[name].alias(name) if name in changed else F.col("doc")[name].alias(name) for name in docs.columns]
    return taken.repartitionByRange("time", "doc_id").sortWithinPartitions("time", "doc_id").select(*columns)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, and when, in the order of training.

    ``positions`` holds the training time of each repeat (0 to 1); documents that
    are not taken come last.
    """
    plan = mix_documents(spark.read.parquet(f"{source}/documents.parquet"))
    order = [F.try_element_at("positions", F.lit(1)).asc_nulls_last(), F.col("doc_id")]
    plan = plan.select("doc_id", "size", "source_size", "target", "taken", "positions")
    return plan.repartitionByRange(*order).sortWithinPartitions(*order)
