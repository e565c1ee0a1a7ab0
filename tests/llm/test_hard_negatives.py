"""Hard negatives against scores of every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.llm import hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int, score double, window int"


def every_score(rows, positives=5, negatives=5):
    """Expected rows by sorting all scores of each anchor."""
    fit = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max(len(r[1]) for r in fit)
    ids, labels = np.array([r[0] for r in fit]), np.array([r[2] for r in fit])
    codes = np.array([[*np.floor(256 * np.array(r[1])), *[0] * (width - len(r[1]))] for r in fit]).astype(np.int64)
    found = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = codes @ codes[a]
        order = np.lexsort((ids, -scores))
        others = order[labels[order] != labels[a]]
        for p in order[(labels[order] == labels[a]) & (ids[order] != ids[a])][:positives]:
            near = others[(80 * scores[p] <= 100 * scores[others]) & (scores[others] <= scores[p])][:negatives]
            found += [(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(near, 1)]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.fixture(scope="module")
def rows():
    # Made up for the test: clusters, copies that tie, odd components, lengths and labels.
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + draw.normal(size=12) * 0.6).tolist(), int(draw.integers(0, 3)), 0.0, 1) for i in range(600)]
    rows += [(1000 + i, centres[0].tolist(), i % 2, 0.0, 1) for i in range(60)]
    rows += [(2000, [0.0] * 12, 1, 0.0, 1), (2010, [], 1, 0.0, 1), (2020, [1.0, 2.0], 2, 0.0, 1), (2030, [3e4] * 12, 2, 0.0, 1), (2031, [3e4] * 12, 1, 0.0, 1), (2032, [3e4] * 12, 2, 0.0, 1)]
    rows += [(2040, None, 1, 0.0, 1), (2050, [1.0] * 12, None, 0.0, 1), (None, [1.0] * 12, 1, 0.0, 1)]
    rows += [(2060, [float("nan")] * 12, 1, 0.0, 1), (2070, [float("inf")] * 12, 1, 0.0, 1), (2080, [None] * 12, 1, 0.0, 1)]
    return rows


def test_windows_equal_a_full_sort(spark, rows):
    frame = spark.createDataFrame(rows, VECTORS).repartition(6)
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)
    expected = every_score(rows)
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected


def test_blocks_of_anchors(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 4000)
    frame = spark.createDataFrame(rows[:300], VECTORS)
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, positives=2, negatives=3)
    assert sorted(map(tuple, found.collect())) == every_score(rows[:300], 2, 3)


def test_repeated_rows_and_too_long_vectors(spark):
    row = (10, [1.0, 0.0], 1, 0.0, 1)
    others = [(1, [1.0, 0.0], 1, 0.0, 1), (2, [0.9, 0.0], 2, 0.0, 1), (3, [1e300, 0.0], 2, 0.0, 1)]
    frame = spark.createDataFrame([row, row, others[1], *others], VECTORS)
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)
    score = 256 * 230
    assert sorted(map(tuple, found.collect())) == [(10, 1, 1, 2, 65536, score), (10, 1, 2, 2, 65536, score)]


def test_nothing_to_mine(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, 0.0, 1)], VECTORS)
    assert hard_negatives.mine_hard_negatives(alone, F.lit(True)).count() == 0


def test_pruning_finds_all_pairs():
    draw = np.random.default_rng(1)
    weights = 200 / np.arange(1, 25)
    one, other = ((draw.normal(size=(n, 24)) * weights).astype(np.int64) for n in (40, 70))
    scores = one @ other.T
    least = np.quantile(scores, 0.98, axis=1).astype(np.int64)
    a, b, found = hard_negatives._pairs(one, other, least)
    assert sorted(zip(a, b, found)) == sorted((i, j, scores[i, j]) for i, j in zip(*np.nonzero(scores >= least[:, None])))
