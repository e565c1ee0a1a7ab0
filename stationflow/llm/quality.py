"""Quality classifier learnt from trusted positives and unlabelled web text.

Good documents are known, bad ones are not, and the web holds both. The risk of
a classifier on bad text is therefore taken as its risk on unlabelled text less
that on the share of positives in it, the class prior. That difference can't be
negative in truth; where a fit drives it below zero it overfits, so the step is
turned round (non-negative unbiased risk).

A text is described by its shape, not its words: how often each kind of
character follows each other. So the classifier works in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.sampling import held_out, sample_ids, texts_of

#: Kinds of bytes: 0 for other control characters, then these, then non-ASCII letters.
KINDS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\n\r",
    b".", b",;:", b"!?", b"'\"()-", b"/\\@_=~`^", b"#$%&*+", b"|<>[]{}",
)
#: Short fits that the class prior is estimated with, each starting from the last estimate.
PRIOR_FITS = 3
_KIND = np.zeros(256, dtype=np.int64)
for _number, _bytes in enumerate(KINDS, 1):
    _KIND[list(_bytes)] = _number
_KIND[128:] = len(KINDS) + 1
_SIDE = len(KINDS) + 2


def shape(text: str | None) -> np.ndarray:
    """Square roots of the shares of character-kind pairs, then repeats of lines and words, and length."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    kinds = _KIND[raw]
    pairs = np.bincount(kinds[:-1] * _SIDE + kinds[1:], minlength=_SIDE**2) if len(raw) > 1 else np.zeros(_SIDE**2)
    lines, words = [x for x in (text or "").split("\n") if x], (text or "").split()
    repeated = sum(map(eq, words, words[1:])) / len(words) if words else 0.0  # the same word twice in a row
    extra = [1 - len(set(lines)) / len(lines) if lines else 0.0, np.sqrt(repeated), np.log1p(len(raw)) / 10]
    return np.concatenate([np.sqrt(pairs / max(len(raw) - 1, 1)), extra])


@dataclass(frozen=True)
class QualityModel:
    """A small network over text shapes; the score is the chance of good quality."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return self.of_shapes(np.stack([shape(t) for t in texts])) if len(texts) else np.zeros(0)

    def of_shapes(self, shapes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_forward((shapes - self.centre) / self.scale, self.hidden, self.out)[1]))


def _forward(inputs: np.ndarray, hidden: np.ndarray, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = np.tanh(inputs @ hidden[:-1] + hidden[-1])
    return middle, np.clip(middle @ out[:-1] + out[-1], -30, 30)


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float,
    units: int = 16, steps: int = 600, rate: float = 0.02, decay: float = 1e-3, seed: int = 0,
) -> QualityModel:
    """Minimise the non-negative unbiased risk under the sigmoid loss, with Adam on all rows."""
    every = np.concatenate([positive, unlabelled])
    centre, scale = every.mean(axis=0), every.std(axis=0) + 1e-2
    positive, unlabelled = (positive - centre) / scale, (unlabelled - centre) / scale
    draw = np.random.default_rng(seed)
    weights = [draw.normal(0, 1 / np.sqrt(every.shape[1]), (every.shape[1] + 1, units)), draw.normal(0, 0.3, units + 1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        slopes = [decay * w for w in weights]
        (p_middle, p_out), (u_middle, u_out) = (_forward(x, *weights) for x in (positive, unlabelled))
        p_bad, u_bad = 1 / (1 + np.exp(-p_out)), 1 / (1 + np.exp(-u_out))  # losses if the truth were bad
        negative = u_bad.mean() - prior * p_bad.mean()
        p_slope, u_slope = p_bad * (1 - p_bad) * prior / len(p_bad), u_bad * (1 - u_bad) / len(u_bad)
        if negative >= 0:
            sides = ((positive, p_middle, -2 * p_slope), (unlabelled, u_middle, u_slope))
        else:
            sides = ((positive, p_middle, p_slope), (unlabelled, u_middle, -u_slope))
        for inputs, middle, slope in sides:
            slopes[1] += np.append(slope @ middle, slope.sum())
            back = slope[:, None] * weights[1][:-1] * (1 - middle**2)
            slopes[0] += np.vstack([inputs.T @ back, back.sum(axis=0)])
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            weights[k] = weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return QualityModel(centre, scale, *weights)


def class_prior(positive: np.ndarray, unlabelled: np.ndarray, risk: float = 0.1) -> float:
    """Share of positives among unlabelled texts, from the scores of both.

    At the top of the scores nearly all unlabelled texts are positives. So the part
    of the unlabelled above a bound, over the part of the positives above it, comes
    down to the share from above. The bound taken is the one with the least ratio
    once chance errors (exceeded with probability ``risk``) are added.
    """
    bounds = np.unique(positive)
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), bounds) / len(scores)
    error = sum(np.sqrt(np.log(4 / risk) / (2 * len(scores))) for scores in (positive, unlabelled))
    best = np.argmin((above(unlabelled) + error) / above(positive))
    return float(min(above(unlabelled)[best] / above(positive)[best], 0.99))


def learn_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, fold_no: int = 1, most: int = 8_000) -> QualityModel | None:
    """Fit on at most ``most`` positives and as many unlabelled texts outside the held-out fold.

    Bad documents are never looked at: the class prior comes from the scores of a
    first fit that takes half of the web for good, and of more fits from there. Without positives there is no model.
    """
    good = labels.filter((F.col("quality") == 1) & ~held_out(F.col("doc_id"), folds, fold_no)).join(docs.select("doc_id"), "doc_id", "left_semi")
    web = docs.filter(~held_out(F.col("doc_id"), folds, fold_no))
    samples = sample_ids(good, most).select("doc_id", F.lit(True).alias("good"))
    samples = samples.unionByName(sample_ids(web, most).select("doc_id", F.lit(False).alias("good")))

    def shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "good": batch["good"], "shape": [shape(t) for t in batch["text"]]})

    rows = texts_of(docs, samples).mapInPandas(shapes, "doc_id bigint, good boolean, shape array<double>").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    if not rows["good"].any() or rows["good"].all():
        return None
    positive, unlabelled = (np.stack(rows.loc[rows["good"] == side, "shape"].tolist()) for side in (True, False))
    prior = 0.5
    for _ in range(PRIOR_FITS):
        first = fit_positive_unlabelled(positive, unlabelled, prior, steps=150)
        prior = class_prior(first.of_shapes(positive), first.of_shapes(unlabelled))
    return fit_positive_unlabelled(positive, unlabelled, prior)


def score_column(model: QualityModel | None):
    """A column function: text to the chance of good quality; 0.5 without a model."""
    if model is None:
        return lambda text: F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.scores(batch.tolist()))

    return score


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, fold_no: int = 1) -> DataFrame:
    """Quality of each whole text: doc_id, held_out, score, predicted (1 from 0.5).

    Null texts count as empty. Repeated rows score alike; other columns are dropped.
    """
    score = score_column(learn_quality(docs, labels, folds, fold_no))
    out = held_out(F.col("doc_id"), folds, fold_no).alias("held_out")
    scored = docs.select("doc_id", out, score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, learning from all labels."""
    return docs.filter(score_column(learn_quality(docs, labels, fold_no=-1))(F.col("text")) >= least)
