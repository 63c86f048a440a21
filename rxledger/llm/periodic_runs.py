"""Runs of words that repeat with a period, found by catchers over completed blocks.

Words are read in order.  Whenever a block of 2**k words is complete, a catcher
looks for its earlier copies two to four block lengths back: a passage that is
said twice in a row, with a period of that size, always has a whole block in
its second half.  From each copy, comparisons advance over the words that
follow and over the suffixes before, as long as words one period apart agree.
What spans two periods is a square, and squares of one period merge into the
run that holds them.  All catchers of a level advance together, in jumps that
are checked by hashes, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.words import Words, find_words, text_chunks

#: Fewest words of a run that counts.
LEAST = 12

_BASE = 0xD6E8FEB86659FD93


class RunHashes:
    """64-bit hashes of any stretch of words, from running sums; stretches of one length can be compared."""

    def __init__(self, codes: np.ndarray):
        powers = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(len(codes) + 1, base, np.uint64)
            steps[0] = 1
            powers.append(np.multiply.accumulate(steps))
        self.down = powers[1]
        self.total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * powers[0][:-1])))

    def __call__(self, start: np.ndarray, length: int) -> np.ndarray:
        return (self.total[start + length] - self.total[start]) * self.down[start]

    def agreement(self, one: np.ndarray, other: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words, ``most`` at most, agree from (or, with ``back``, before) two positions on."""
        done, step = np.zeros(len(one), np.int64), 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            some = np.flatnonzero(done + step <= most)
            ahead = -done[some] - step if back else done[some]
            done[some] += step * (self(one[some] + ahead, step) == self(other[some] + ahead, step))
        return done


def _covers(runs: np.ndarray, size: int, blocks: int) -> np.ndarray:
    """For each block, the first word of a known run that holds it and has a period of at most its size."""
    covers = np.full(blocks, np.iinfo(np.int64).max)
    start, end, _ = runs[:, runs[2] <= size]
    first, count = -(-start // size), end // size - -(-start // size)
    start, first, count = start[count > 0], first[count > 0], count[count > 0]
    block = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    np.minimum.at(covers, block, np.repeat(start, count))
    return covers


def find_runs(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Start, end and smallest period of every run of at least two periods, by start and period.

    ``codes`` are the words of several texts, text i from ``first[i]`` to
    ``first[i + 1]``; runs don't reach from one text into the next.
    """
    sizes = np.diff(first)
    low, high = np.repeat(first[:-1], sizes), np.repeat(first[1:], sizes)
    hashes = RunHashes(codes)

    # A period of one word: stretches of equal neighbours.
    same = np.zeros(len(codes) + 1, bool)
    same[1:-1] = (codes[1:] == codes[:-1]) & (low[1:] == low[:-1])
    edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    runs = np.stack((edges[:, 0], edges[:, 1] + 1, np.ones(len(edges), np.int64)))

    size = 1
    while 4 * size <= sizes.max(initial=0):
        block = np.arange(0, len(codes) - size + 1, size)
        covers = _covers(runs, size, len(block))
        block = block[(block + size <= high[block]) & (high[block] - low[block] >= 4 * size)]
        windows = hashes(np.arange(len(codes) - size + 1), size)
        earlier = np.lib.stride_tricks.sliding_window_view(np.concatenate((np.zeros(4 * size - 1, np.uint64), windows)), 2 * size)
        row, back = np.nonzero(earlier[block] == windows[block, None])
        late = block[row]
        copy = late - 4 * size + 1 + back
        # A copy within a known run of a shorter period would only give that run again.
        new = (copy >= low[late]) & (copy < covers[late // size])
        late, copy = late[new], copy[new]
        period = late - copy
        end = late + size
        end += hashes.agreement(end, end - period, high[late] - end, back=False)
        start = copy - hashes.agreement(late, copy, copy - low[late], back=True)
        square = end - start >= 2 * period
        runs = np.concatenate((runs, np.stack((start, end, period))[:, square]), axis=1)
        # The same stretch also repeats at multiples of its period: keep the smallest.
        runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
        runs = runs[:, np.concatenate(([True], (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)))[: runs.shape[1]]]
        size *= 2
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words joined by single spaces."""
    text, start, end = words.text_of_word()[kept], words.start[kept], words.end[kept]
    length = end - start
    length[:-1] += text[1:] == text[:-1]
    after = np.cumsum(length)
    data = np.append(words.data, np.uint8(0x20))[np.repeat(start - after + length, length) + np.arange(after[-1] if len(after) else 0)]
    data[after[length > end - start] - 1] = 0x20
    offsets = np.concatenate(([0], after))[np.searchsorted(text, np.arange(len(words.first)))]
    return pa.LargeStringArray.from_buffers(len(words.first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _collapse(least: int):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_chunks(batch.column(1)):
                words = find_words(texts)
                runs = find_runs(words.hashes(), words.first)
                start, end, period = runs[:, runs[1] - runs[0] >= least]
                change = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                first = words.first[np.searchsorted(words.first, start, "right") - 1]
                fields = [pa.array(values) for values in (start - first, end - start, period)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(texts)),
                        pa.array(np.diff(words.first)),
                        pa.ListArray.from_arrays(np.searchsorted(start, words.first).astype(np.int32), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                        _joined(words, np.cumsum(change[:-1]) == 0),
                    ],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    return collapse


def collapse_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Find passages that repeat in place in each document and cut them to one period.

    ``docs`` needs doc_id and text.  A run is a longest stretch of words in
    which words one period apart are equal, of at least two periods and
    ``least`` words; its period is the smallest possible.  Returns one row per
    row of ``docs``: doc_id, n_words, runs (start, length and period in words,
    by start, then period) and collapsed, the words outside the runs and in
    the first period of each, joined by single spaces, unless another run cuts
    them.  Null and empty texts have no words and no runs; an empty table gives
    no rows.  Each text is handled whole, in memory that grows with its length.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return texts.mapInArrow(_collapse(least), f"doc_id bigint, n_words bigint, runs {runs}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per document of ``collapse_runs``: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs, the first counts, then that with the smallest period;
    without runs, its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length.alias("length"), (-run.start).alias("start"), (-run.period).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
