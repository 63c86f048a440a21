"""A hidden Markov language model, trained by Baum-Welch counts that are summed over the cluster.

Latent states emit frequent words, or a common mark for all rare words.  Which
rare word it is depends on its corpus count alone, so a text's likelihood is the
forward recursion over frequent words and marks times one factor per rare
word.  Frequent words are bounded in number whatever the corpus, and only their
table is sent to the tasks; counts of rare words stay in the cluster and are
joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.tables import outside_fold
from rxledger.llm.words import CHUNK_BYTES, find_words, text_chunks

#: Latent states, and Baum-Welch passes over all training texts.
STATES, PASSES = 8, 3
#: A word is frequent if it makes up at least one in so many tokens, so there are at most so many.
FREQUENT = 1 << 16
#: Texts (whole ones, of at most so many characters), and passes over them, from which the first full pass starts.
START_TEXTS, START_CHARS, START_PASSES = 600, 20_000, 25
#: Tokens trained on in one go.
SEGMENT = 256
#: The code of a text's end, which counts as a token.
END = np.uint64(0)


def token_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all tokens (lower-cased words, then one end per text), and where each text begins."""
    words = find_words(texts, lower=True)
    return np.insert(words.hashes(), words.first[1:], END), words.first + np.arange(len(words.first))


class Model(NamedTuple):
    """Start, transition and emission probabilities; the last emission column is the mark of rare words."""

    words: np.ndarray
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """Column of every token."""
        if not len(self.words):
            return np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        return np.where(self.words[at] == codes, at, len(self.words))

    def forward(self, symbols: np.ndarray, first: np.ndarray, states: np.ndarray | None = None) -> np.ndarray:
        """Natural logarithm of the probability of each sequence symbols[first[i]:first[i + 1]].

        All sequences advance together, one token at a time.  ``states``, if
        given, receives the scaled forward probabilities of every token.
        """
        begin, active, order = _side_by_side(first)
        emitted = np.ascontiguousarray(self.emits.T)[symbols]
        total, state = np.zeros(len(order)), None
        for t, n in enumerate(active):
            at = begin[:n] + t
            state = (self.start if t == 0 else state[:n] @ self.moves) * emitted[at]
            scale = state.sum(1)
            state /= scale[:, None]
            total[:n] += np.log(scale)
            if states is not None:
                states[at] = state
        found = np.empty(len(order))
        found[order] = total
        return found

    def expected_counts(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts of the sequences: of first states, of moves, and of emissions (symbol, state)."""
        states = np.empty((len(symbols), STATES), self.emits.dtype)
        self.forward(symbols, first, states)
        begin, active, _ = _side_by_side(first)
        emitted = np.ascontiguousarray(self.emits.T)[symbols]
        moves, ahead = np.zeros((STATES, STATES)), np.zeros((0, STATES), self.emits.dtype)
        for t in range(len(active) - 1, -1, -1):
            at = begin[: active[t]] + t
            behind = np.ones((active[t], STATES), self.emits.dtype)
            if len(ahead):
                now = states[at[: len(ahead)]]
                back = ahead @ self.moves.T
                both = (now * back).sum(1, keepdims=True)
                moves += now.T @ (ahead / both)
                behind[: len(ahead)] = back / both
            share = states[at] * behind
            share /= share.sum(1, keepdims=True)
            ahead = behind * emitted[at]
            ahead /= ahead.sum(1, keepdims=True)
            states[at] = share  # the forward states of this step are no longer needed
        size = self.emits.shape[1]
        emits = np.stack([np.bincount(symbols, states[:, k], size) for k in range(STATES)], axis=1)
        return states[first[:-1]].sum(0), moves * self.moves, emits

    def updated(self, starts: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Model:
        """The model that these counts make likeliest, smoothed by a few tokens of the whole corpus."""
        common = (emits.sum(1) + 0.5) / (emits.sum() + 0.5 * len(emits))
        emits = emits + 50 * common[:, None]
        share = lambda x: ((x + 0.1) / (x + 0.1).sum(-1, keepdims=True)).astype(np.float32)
        return Model(self.words, share(starts), share(moves), (emits / emits.sum(0)).T.astype(np.float32))


def _side_by_side(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences, longest first: where each begins, how many have a token at each step, and which they are."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    return first[:-1][order], active, order


def _segments(first: np.ndarray) -> np.ndarray:
    """Bounds of the texts and of their segments of at most SEGMENT tokens."""
    pieces = -(-np.diff(first) // SEGMENT)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.append(np.repeat(first[:-1], pieces) + nth * SEGMENT, first[-1])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in text_chunks(batch.column(0), 4 * CHUNK_BYTES):
            codes, counts = np.unique(token_codes(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _baum_welch(model: Model):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = model.emits.shape[1]
        total = np.zeros((1 + STATES + size, STATES))  # first states, moves, emissions
        for batch in batches:
            for _, texts in text_chunks(batch.column(0), 4 * CHUNK_BYTES):
                codes, first = token_codes(texts)
                starts, moves, emits = model.expected_counts(model.symbols(codes), _segments(first))
                total += np.vstack((starts, moves, emits))
        rows = np.flatnonzero(total.sum(1))
        columns = [pa.array(rows)] + [pa.array(total[rows, k]) for k in range(STATES)]
        yield pa.RecordBatch.from_arrays(columns, names=["row", *(f"s{k}" for k in range(STATES))])

    return count


def _few_texts(texts: DataFrame, count: int) -> pa.Array:
    """About START_TEXTS short texts of ``count`` rows (text, key), chosen by hash; few more than these reach the driver."""
    share = min(1.0, 4 * START_TEXTS / max(count, 1))
    short = texts.where((F.length("text") <= START_CHARS) & (F.pmod("key", F.lit(1 << 30)) < int(share * (1 << 30))))
    return pa.array([row.text for row in short.orderBy("key").limit(START_TEXTS).collect()], pa.string())


def train(texts: DataFrame, count: int, frequent: np.ndarray) -> Model:
    """Train on all ``count`` rows of ``texts`` (text, key: a hash); ``frequent`` holds the sorted codes of the words that states emit.

    States begin as chance makes them and first part on a few texts, then
    every pass sums the counts of all texts.  Counts are taken in segments of
    long texts; scoring is not.
    """
    random = np.random.default_rng(3)
    size = len(frequent) + 1
    even = np.full(STATES, 1 / STATES, np.float32)
    moves = (0.9 * np.eye(STATES) + 0.1 / STATES).astype(np.float32)
    model = Model(frequent, even, moves, random.dirichlet(np.ones(size), STATES).astype(np.float32) + np.float32(1e-9))
    some = _few_texts(texts, count)
    codes, first = token_codes(some)
    for _ in range(START_PASSES if len(some) else 0):
        model = model.updated(*model.expected_counts(model.symbols(codes), _segments(first)))
    schema = ", ".join(["row bigint", *(f"s{k} double" for k in range(STATES))])
    for _ in range(PASSES):
        counts = texts.select("text").mapInArrow(_baum_welch(model), schema).groupBy("row").agg(*(F.sum(f"s{k}") for k in range(STATES)))
        total = np.zeros((1 + STATES + size, STATES))
        for row in counts.collect():  # one row per frequent word at most
            total[row[0]] = row[1:]
        model = model.updated(total[0], total[1 : 1 + STATES], total[1 + STATES :])
    return model


def _score(model: Model, logs: np.ndarray):
    """Batches of (key, doc_id, held_out, text) to each text's likelihood without its rare words' factors."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_chunks(batch.column(3), 4 * CHUNK_BYTES):
                codes, first = token_codes(texts)
                symbols = model.symbols(codes)
                rare = symbols == len(model.words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(row, len(texts)) for c in range(3)]
                    + [
                        pa.array(np.diff(first)),
                        pa.array(np.add.reduceat(rare.astype(np.int64), first[:-1])),
                        pa.array(np.add.reduceat(logs[symbols], first[:-1])),
                        pa.array(model.forward(symbols, first) / np.log(10)),
                    ],
                    names=["key", "doc_id", "held_out", "n_tokens", "n_rare", "frequent_logs", "forward"],
                )

    return score


def _rare_words(model: Model):
    """Batches of (key, text) to the rare words of each text with their counts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column(0))
            for row, texts in text_chunks(batch.column(1)):
                codes, first = token_codes(texts)
                rare = np.flatnonzero(model.symbols(codes) == len(model.words))
                text_of = np.repeat(np.arange(len(texts)), np.diff(first))[rare]
                order = np.lexsort((codes[rare], text_of))
                codes, text_of = codes[rare][order], text_of[order]
                new = np.flatnonzero(np.concatenate(([True], (codes[1:] != codes[:-1]) | (text_of[1:] != text_of[:-1])))[: len(codes)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[text_of[new] + row]),
                        pa.array(codes[new].view(np.int64)),
                        pa.array(np.diff(np.append(new, len(codes))).astype(np.int32)),
                    ],
                    names=["key", "word", "times"],
                )

    return find


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text by a model learned from those for which ``training`` holds.

    ``docs`` needs doc_id and text; a null text is empty and has only its end
    as a token.  Returns per document: doc_id, held_out, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (by word counts alone,
    each plus one) and score, both log10 probabilities.  Without training texts
    every token is as likely as any other and both scores are 0.  Repeated rows
    score alike.  An empty table gives no rows.
    """
    texts = docs.select(
        F.xxhash64("doc_id", "text").alias("key"),
        "doc_id",
        (~F.coalesce(training, F.lit(False))).alias("held_out"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    learned = texts.where("not held_out").select("text", "key")
    counts = learned.select("text").mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    ends = F.sum(F.when(F.col("word") == int(END), F.col("n")))  # one for each text
    tokens, kinds, count = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(ends, F.lit(0))).first()
    frequent = counts.where(F.col("n") * FREQUENT >= tokens).toPandas()
    codes = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    n = frequent["n"].to_numpy(np.int64)[order]
    model = train(learned, count, codes[order])
    rare_mass = int(tokens - n.sum()) + (kinds - len(n)) + 1  # each rare word's count plus one, and one for all unseen

    scored = texts.mapInArrow(
        _score(model, np.append(np.log10(n + 1), 0.0)),
        f"key bigint, doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens bigint, "
        "n_rare bigint, frequent_logs double, forward double",
    )
    rare = texts.select("key", "text").mapInArrow(_rare_words(model), "key bigint, word bigint, times int")
    known = counts.where(F.col("n") * FREQUENT < tokens)
    rare = rare.join(known, "word", "left").groupBy(F.col("key").alias("rare_key")).agg(
        F.sum("times").alias("times"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("known"),
        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"),
    )
    # Rows alike in id and text have added up under one key.
    part = F.coalesce(F.col("n_rare") / F.col("times"), F.lit(0.0))
    logs = part * F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, F.col("key") == F.col("rare_key"), "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + F.round(part * F.coalesce("known", F.lit(0))).cast("long")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_logs") + logs - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        (F.col("forward") + logs - F.col("n_rare") * float(np.log10(rare_mass))).alias("score"),
    )


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """Log-probabilities of all documents, learned from six sevenths of them."""
    return score_documents(spark.read.parquet(f"{source}/documents.parquet"), outside_fold(7, 2))
