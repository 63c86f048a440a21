"""Periodic runs of words against a brute-force search."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from rxledger.llm.periodic_runs import collapse_runs, find_runs, run_digests


def runs_by_definition(words: list, least: int = 1) -> list[tuple[int, int, int]]:
    """(start, end, period) of all runs, by trying every period at every place."""
    smallest = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                smallest.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end, period) for (start, end), period in smallest.items())


def some_texts() -> list[list[int]]:
    random = np.random.default_rng(1)
    texts = [random.integers(0, kinds, length).tolist() for kinds in (1, 2, 2, 3, 40) for length in (0, 1, 2, 5, 33, 150)]
    for period, length in ((7, 60), (20, 41), (33, 200), (64, 128), (50, 99)):
        part = random.integers(0, 5, period).tolist()
        texts.append(random.integers(0, 5, 30).tolist() + (part * 9)[:length] + random.integers(0, 5, 17).tolist())
    texts.append(([1] * 40 + [2]) * 6)
    texts.append(([1, 2] * 10 + [3]) * 5 + [1, 2] * 30)
    return texts


def test_runs_equal_brute_force():
    texts = some_texts()
    first = np.concatenate(([0], np.cumsum([len(text) for text in texts])))
    codes = np.random.default_rng(2).integers(0, 1 << 63, 64, np.uint64)[np.concatenate(texts).astype(int)]
    found = find_runs(codes, first).T.tolist()
    expected = [[start + at, end + at, period] for text, at in zip(texts, first) for start, end, period in runs_by_definition(text)]
    assert sorted(found) == sorted(expected) and len(found) > 200


def test_collapsed_texts_and_digests(spark):
    texts = [" ".join(f"w{word}" for word in words) for words in some_texts()]
    texts += [None, "", " \n ", "é ü\t" * 30 + "end", "one  two\nthree", "long " + " ".join(f"v{i % 30_000}" for i in range(200_000))]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)] + [(3, texts[3], 1)], "doc_id bigint, text string, runs int")
    found = collapse_runs(docs)
    rows = {row.doc_id: row for row in found.join(run_digests(found), "doc_id").collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = runs_by_definition(words, 12) if len(words) < 10_000 else [(1, 200_001, 30_000)]
        gone = {at for start, end, period in runs for at in range(start + period, end)}
        collapsed = " ".join(word for at, word in enumerate(words) if at not in gone)
        row = rows[i]
        assert [(run.start, run.start + run.length, run.period) for run in row["runs"]] == runs
        assert row.collapsed == collapsed and row.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()
        lines = "".join(f"{start},{end - start},{period}\n" for start, end, period in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest() and row.n_runs == len(runs)
        if runs:
            start, end, period = min(runs, key=lambda run: (run[0] - run[1], run[0], run[2]))
            assert (row.start, row.length, row.period, row.exponent_milli) == (start, end - start, period, 1000 * (end - start) // period)
        else:
            assert row.start is row.length is row.period is row.exponent_milli is None
    assert collapse_runs(docs.where("false")).count() == 0
