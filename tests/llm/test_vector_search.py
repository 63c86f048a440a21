"""Exact vector searches on small tables with odd rows, against brute-force answers."""

from __future__ import annotations

import numpy as np
import pytest

from rxledger.llm import cells, hard_negatives, top_products

SCHEMA = "vec_id bigint, embedding array<float>, label int, part int, score string"


def odd_vectors(spark, random, count: int = 700):
    """Vectors of many lengths with near copies, equal vectors, repeated rows, nulls and other dimensions."""
    rows = random.standard_normal((count, 12)) * random.choice([0.2, 1.0, 1.0, 3.0], (count, 1))
    rows[100:200] = rows[:100] + 0.01 * random.standard_normal((100, 12))
    rows[200:220] = rows[7]
    rows[220] = 0
    table = [(i, row.astype(np.float32).tolist(), int(i % 3 != 0), None, "s") for i, row in enumerate(rows)]
    table += table[40:60]
    broken = [(900, None, 1), (901, [None] * 12, 1), (902, [float("nan")] * 12, 0), (903, [float("inf")] * 12, 0), (None, [1.0] * 12, 1)]
    broken += [(904, [1.0, 2.0], 1), (950, [2.0, 1.0], 0), (951, [], 0), (1000, [1.0] * 12, None)]
    return spark.createDataFrame(table + [(*row, None, "s") for row in broken], SCHEMA)


def usable(frame) -> dict[int, tuple[np.ndarray, int | None]]:
    rows = {}
    for row in frame.collect():
        if row.vec_id is not None and row.embedding is not None and all(x is not None and np.isfinite(x) for x in row.embedding):
            rows[row.vec_id] = (np.floor(256 * np.array(row.embedding, np.float64)).astype(np.int64), row.label)
    return rows


def ranked(scores: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
    return sorted(scores, key=lambda pair: (-pair[1], pair[0]))[:k]


@pytest.fixture(params=[1, 2])
def small_cells(request, monkeypatch):
    """Once with cells that hold everything, once with many cells and buckets."""
    if request.param == 2:
        monkeypatch.setattr(cells, "QUERIES", 5)
        monkeypatch.setattr(cells, "VECTORS", 150)
        for module in (top_products, hard_negatives):
            monkeypatch.setattr(module, "BUCKET", 32)
            monkeypatch.setattr(module, "SLICE", 4)
    return request.param


def test_top_products_equal_brute_force(spark, small_cells):
    vectors = odd_vectors(spark, np.random.default_rng(small_cells))
    rows = usable(vectors)
    found = {}
    for row in sorted(top_products.top_products(vectors.where("vec_id % 10 = 0"), vectors).collect(), key=lambda row: row["rank"]):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    expected = {}
    for query, (own, _) in rows.items():
        others = [(i, int(own @ other)) for i, (other, _) in rows.items() if i != query and len(other) == len(own)]
        if query % 10 == 0 and others:
            expected[query] = ranked(others, 5)
    assert found == expected and len(found[950]) == 1


def test_unit_vectors_near_in_coordinates_include_all_above_the_cosine():
    random = np.random.default_rng(3)
    queries, others = (rows / np.linalg.norm(rows, axis=1, keepdims=True) for rows in random.standard_normal((2, 300, 4)))
    i, j = top_products._near_in_coordinates(queries, others, np.full(300, 0.92))
    near = set(zip(i.tolist(), j.tolist()))
    wanted = {(int(a), int(b)) for a, b in zip(*np.nonzero(queries @ others.T >= 0.92))}
    assert wanted <= near and len(near) < 90_000 / 4


def test_hard_negatives_equal_brute_force(spark, small_cells):
    vectors = odd_vectors(spark, np.random.default_rng(10 + small_cells))
    rows = {i: row for i, row in usable(vectors).items() if row[1] is not None}
    found = {}
    mined = hard_negatives.mine_hard_negatives(vectors.where("vec_id % 10 = 0"), vectors, positives=3, negatives=6).collect()
    for row in sorted(mined, key=lambda row: row["rank"]):
        found.setdefault((row.anchor_id, row.positive_id, row.positive_score), []).append((row.negative_id, row.negative_score))
    expected = {}
    for anchor, (own, label) in rows.items():
        if anchor % 10:
            continue
        scores = [(i, int(own @ other), kind) for i, (other, kind) in rows.items() if i != anchor and len(other) == len(own)]
        for positive, score in ranked([(i, s) for i, s, kind in scores if kind == label], 3):
            negatives = ranked([(i, s) for i, s, kind in scores if kind != label and 30 * score <= 100 * s <= 90 * score], 6)
            if negatives:
                expected[anchor, positive, score] = negatives
    assert found == expected and len(found) > 50


def test_intervals_hold_the_inner_product():
    random = np.random.default_rng(4)
    vectors, anchors = random.integers(-300, 300, (500, 20)).astype(float), random.integers(-300, 300, (40, 20)).astype(float)
    vectors[0] = 0
    low, high = hard_negatives.Anchors(anchors).intervals(slice(0, 40), *hard_negatives.encode(vectors))
    products = anchors @ vectors.T
    assert (low <= products).all() and (products <= high).all()
    assert np.median(high - low) < 0.8 * np.median(np.linalg.norm(anchors, axis=1)) * np.median(np.linalg.norm(vectors, axis=1))


def test_searches_of_empty_tables(spark):
    none = odd_vectors(spark, np.random.default_rng(5), 230).where("vec_id < 0")
    some = odd_vectors(spark, np.random.default_rng(5), 230)
    for search in (top_products.top_products, hard_negatives.mine_hard_negatives):
        assert search(none, none).count() == search(none, some).count() == search(some, none).count() == 0
