"""Mine hard negatives: rows of other labels that score almost as high as a positive.

A threshold join in the manner of L2AP finds them. Anchors meet all rows in
blocks, dimension by dimension. The dimensions at the end, whose norms can't
lift any pair over its threshold by much, stay out of this index; pairs whose
partial score and remaining norms don't reach the threshold are dropped there,
and only the rest is scored to the end. Thresholds begin where a few rows are
expected to pass, and are lowered for the windows that don't fill, down to the
window's own limit. So the result is exact, whatever the vectors look like.

Rows are read where they lie. What moves is a bounded block of anchors at a time,
and a few rows for each anchor and task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.session import new_run_folder

#: Bytes of the anchors' vectors that tasks hold at a time.
BLOCK_BYTES = 1 << 25
#: Scores worked out at a time in a task.
SCORES_AT_ONCE = 1 << 21
#: Rows expected to pass a window's first threshold, for each one wanted; each lower one expects so many times more.
SPARE = 16
#: Vectors of this length or more take no part: their scores could pass 64 bits.
TOO_LONG = 2**31

_ANY = -(2**62)
_NORMAL = NormalDist()

FOUND = "window bigint, anchor_id bigint, positive_id bigint, positive_score bigint, last boolean, vec_id bigint, score bigint"
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass
class Anchors:
    """A block of anchors, and the number of rows that share their label."""

    ids: np.ndarray
    labels: np.ndarray
    alike: np.ndarray
    codes: np.ndarray  # one row each


@dataclass
class Windows:
    """Score ranges to fill, ascending by anchor."""

    anchor: np.ndarray  # place in the block
    top: np.ndarray  # highest score allowed
    floor: np.ndarray  # lowest score allowed
    positive: np.ndarray
    low: np.ndarray  # threshold of this search

    def take(self, chosen: np.ndarray) -> Windows:
        return Windows(*[getattr(self, name)[chosen] for name in self.__dataclass_fields__])


class Search:
    """The best rows of one task for each window."""

    def __init__(self, anchors: Anchors, windows: Windows, same_label: bool, most: int) -> None:
        self.anchors, self.windows, self.same_label, self.most = anchors, windows, same_label, most
        self.low = windows.low.copy()  # rises as windows fill
        self.first = np.searchsorted(windows.anchor, np.arange(len(anchors.ids) + 1))
        self.used = np.flatnonzero(np.diff(self.first))
        self.best = np.zeros((0, 3), np.int64)  # window, score, row

    def add(self, ids: np.ndarray, labels: np.ndarray, codes: np.ndarray) -> None:
        """Search some rows."""
        if not len(self.used) or not len(ids):
            return
        if self.same_label:
            groups = [(self.used[self.anchors.labels[self.used] == x], np.flatnonzero(labels == x)) for x in np.unique(labels)]
        else:
            groups = [(self.used, np.arange(len(ids)))]
        for anchors, rows in groups:
            step = max(1, SCORES_AT_ONCE // max(1, len(rows)))
            for at in range(0, len(anchors), step):
                self._join(anchors[at : at + step], ids[rows], labels[rows], codes[rows])

    def _join(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, codes: np.ndarray) -> None:
        least = np.minimum.reduceat(self.low, self.first[anchors])
        one, other, scores = _pairs(self.anchors.codes[anchors], codes, least)
        one = anchors[one]
        if self.same_label:
            fits = ids[other] != self.anchors.ids[one]
        else:
            fits = labels[other] != self.anchors.labels[one]
        one, other, scores = one[fits], other[fits], scores[fits]
        found = [self.best]
        for nth in range(int(np.diff(self.first).max())):
            window = self.first[one] + nth
            there = window < self.first[one + 1]
            window = np.where(there, window, 0)
            there &= (scores <= self.windows.top[window]) & (scores >= self.low[window])
            found.append(np.column_stack([window[there], scores[there], ids[other[there]]]))
        if sum(map(len, found[1:])):
            self._keep(np.concatenate(found))

    def _keep(self, found: np.ndarray) -> None:
        """Keep each window's first rows, and let a full window ask for its last score."""
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        starts = np.searchsorted(found[:, 0], found[:, 0])
        place = np.arange(len(found)) - starts
        full = found[place == self.most - 1]
        self.low[full[:, 0]] = np.maximum(self.low[full[:, 0]], full[:, 1])
        self.best = found[place < self.most]


def _pairs(one: np.ndarray, other: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of rows whose inner product reaches the first row's threshold, with the products."""
    tails = [np.sqrt(np.cumsum((x.astype(np.float64) ** 2)[:, ::-1], axis=1)[:, ::-1]) for x in (one, other)]
    most = [t.max(axis=0, initial=0) for t in tails]
    if most[0][:1].sum() * most[1][:1].sum() >= 2**52:  # doubles would round
        scores = one @ other.T
        found = np.nonzero(scores >= least[:, None])
        return *found, scores[found]
    one, other = one.astype(np.float64), other.astype(np.float64)
    # The index ends where what follows adds less than half of any threshold.
    short = np.flatnonzero(most[0] * most[1] < least.min(initial=2**62) / 2)
    end = int(short[0]) if len(short) else one.shape[1]
    partial = one[:, :end] @ other[:, :end].T
    if end == one.shape[1]:
        found = np.nonzero(partial >= least[:, None])
        return *found, partial[found].astype(np.int64)
    reach = partial + tails[0][:, end, None] * tails[1][None, :, end] + 1  # one more than rounding can take
    first, second = np.nonzero(reach >= least[:, None])
    scores = partial[first, second]
    for at in range(0, len(first), SCORES_AT_ONCE // 8):
        part = slice(at, at + SCORES_AT_ONCE // 8)
        scores[part] += np.einsum("ij,ij->i", one[first[part], end:], other[second[part], end:])
    passed = scores >= least[first]
    return first[passed], second[passed], scores[passed].astype(np.int64)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones go on with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _thresholds(anchors: Anchors, windows: Windows, rows: np.ndarray, spread: float, expected: float) -> np.ndarray:
    """Scores that about ``expected`` rows of each window reach, if vectors point anywhere alike."""
    low = windows.floor.copy()
    deviation = np.sqrt((anchors.codes.astype(np.float64) ** 2).sum(axis=1)) * spread
    for at, (anchor, top) in enumerate(zip(windows.anchor.tolist(), windows.top.tolist())):
        sigma, n = deviation[anchor], rows[anchor]
        if sigma > 0 and n > 0:
            share = (1 - _NORMAL.cdf(top / sigma)) + expected / n
            if share < 0.5:
                low[at] = max(low[at], int(-_NORMAL.inv_cdf(share) * sigma))
    return low


def _fill(table: DataFrame, anchors: Anchors, windows: Windows, same_label: bool, most: int, count: int, spread: float, folder: str) -> list[str]:
    """Search until every window is full or searched to its floor; the folders that hold the results."""
    spark, width, done = table.sparkSession, anchors.codes.shape[1], []
    rows = anchors.alike if same_label else count - anchors.alike
    open_windows, expected = np.arange(len(windows.anchor)), float(SPARE * most)
    while len(open_windows):
        now = windows.take(open_windows)
        now = replace(now, low=_thresholds(anchors, now, rows, spread, expected))
        shared = spark.sparkContext.broadcast((anchors, now, open_windows))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            anchors, now, numbers = shared.value
            task = Search(anchors, now, same_label, most)
            for batch in batches:
                ids, labels, codes = batch.columns
                task.add(ids.to_numpy(), labels.to_numpy(), _matrix(codes, width))
            window, score, row = task.best.T
            columns = [numbers[window], anchors.ids[now.anchor[window]], now.positive[window], now.top[window]]
            columns += [now.low[window] <= now.floor[window], row, score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in FOUND.split(", ")])

        found = table.select("vec_id", "label", "codes").mapInArrow(search, FOUND)
        best = Window.partitionBy("window")
        ranked = found.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), "vec_id")))
        ranked = ranked.filter(F.col("rank") <= most).withColumn("filled", F.count("*").over(best))
        done.append(f"{folder}/{len(done)}")
        ranked.filter(F.col("last") | (F.col("filled") == most)).write.parquet(done[-1])
        shared.destroy()
        full = [r.window for r in spark.read.parquet(done[-1]).select("window").distinct().collect()]
        open_windows = np.setdiff1d(open_windows[now.low > now.floor], full)
        expected *= SPARE
    return done


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_share: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives of each anchor and positive.

    ``vectors`` has vec_id, embedding and label; ``anchors`` says which rows are
    anchors. Components count as the whole number below ``scale`` times their
    value, a score is an inner product of these, and higher scores come first,
    ties by vec_id. An anchor's positives are its first ``positives`` other rows
    of its label. For each, its negatives are the first ``negatives`` rows of
    other labels that score at most as high, and at least ``least_share`` per cent
    of that.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows take no part if the id, label, vector or a component
    is null, a component isn't finite, or the scaled vector is 2^31 or longer.
    Shorter vectors count as if they went on with zeros. Repeated rows count
    each time, but never as partners of an anchor with their id; of anchors
    that share an id, the least vector stands for all. Other columns play no
    part. Windows without a row, and empty tables, give no rows.
    """
    spark, folder = vectors.sparkSession, new_run_folder(vectors.sparkSession, "hard-negatives")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < TOO_LONG / scale)
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", real))
    square = F.aggregate("codes", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    coded = usable.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), scaled.alias("codes"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
    ).withColumn("square", square)
    coded.filter(F.col("square") < float(TOO_LONG) ** 2).write.parquet(f"{folder}/rows")
    table = spark.read.parquet(f"{folder}/rows")

    chosen = table.filter("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "codes")).alias("row")).select("vec_id", "row.*")
    chosen.join(table.groupBy("label").agg(F.count("*").alias("alike")), "label").write.parquet(f"{folder}/anchors")
    chosen = spark.read.parquet(f"{folder}/anchors")
    size = table.agg(F.count("*").alias("rows"), F.max(F.size("codes")).alias("width"), F.avg("square").alias("square")).first()
    width = max(size.width or 0, 1)
    spread = ((size.square or 0.0) / width) ** 0.5
    blocks = -(-chosen.count() * width * 8 // BLOCK_BYTES)

    results = []
    for block in range(blocks):
        part = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        if not len(part):
            continue
        held = Anchors(*[part[c].to_numpy() for c in ("vec_id", "label", "alike")], _matrix(part["codes"], width))
        every = np.arange(len(held.ids))
        anything = np.full(len(every), _ANY)
        near = Windows(every, -anything, anything, np.zeros_like(every), anything)
        at = f"{folder}/block-{block}"
        found = _fill(table, held, near, True, positives, size.rows, spread, f"{at}/positives")
        # At most ``positives`` rows for each anchor of the block.
        best = spark.read.parquet(*found).select("window", "vec_id", "score").filter("score >= 0").orderBy("window", "rank").toArrow()
        window, positive, score = [best[c].to_numpy() for c in ("window", "vec_id", "score")]
        floor = -(-least_share * score // 100)
        below = Windows(window, score, floor, positive, floor)
        results += _fill(table, held, below, False, negatives, size.rows, spread, f"{at}/negatives")
    if not results:
        return spark.createDataFrame([], RESULT)
    return spark.read.parquet(*results).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
