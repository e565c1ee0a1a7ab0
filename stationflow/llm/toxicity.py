"""Toxicity by a factorization machine over hashed terms.

Each term has a weight and a short vector; two terms that meet in a document add
the product of their vectors. So an insult near the mention of a group counts
for more than the two apart, which a sum of weights can't express.

Terms are lower-case words and their beginnings, which catches inflected and
compound forms. Each run of letters is a word, and so are all letters between
white space together, which sees through dots or stars put into a word. Scripts
that don't separate words also give all short runs of their characters. Only
terms that differ clearly between toxic and clean training texts enter the model,
alone or beside another such term, so long clean texts don't add up to a high score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from unicodedata import category
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.memo import TEXTS_AT_ONCE, Memo
from stationflow.llm.sampling import held_out, sample_ids, texts_of

HASHES = 1 << 22
#: Lengths of the word beginnings that are terms of their own.
BEGINNINGS = (5,)
#: Least log-likelihood ratio of a term between toxic and clean texts.
EVIDENCE = 12.0
#: The same for a partner among the texts with a telling term; higher, as there are far more pairs.
PAIR_EVIDENCE = 20.0
#: Characters of scripts that don't separate words: Thai to Burmese, Khmer, Tai, kana and Han.
UNSPACED = (
    "\u0e00-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
)
#: Lengths of the runs of such characters that are terms.
GRAMS = (1, 2, 3, 4)
_LETTERS = re.compile(r"[^\W\d_]+")
_SCRIPTS = re.compile(f"[{UNSPACED}]+|[^{UNSPACED}]+")
_UNSPACED = re.compile(f"[{UNSPACED}]")


def word_terms(chunk: str) -> list[int]:
    """Hashed terms of one piece of text between white space."""
    chunk = chunk.lower()
    if not (chunk.isascii() or chunk.isalpha()):  # accents, vowel signs and joiners don't end a word
        chunk = "".join(c for c in chunk if category(c) not in ("Mn", "Mc", "Me", "Cf"))
    runs = _LETTERS.findall(chunk)
    if not chunk.isascii():
        runs = [part for run in runs for part in _SCRIPTS.findall(run)]
    words = runs if len(runs) < 2 else dict.fromkeys(["".join(runs), *runs])
    terms = [*words, *[f"{word[:n]}*" for word in words for n in BEGINNINGS if len(word) >= n]]
    if not chunk.isascii():
        grams = {run[at : at + n]: None for run in runs if _UNSPACED.match(run) for n in GRAMS for at in range(len(run) - n + 1)}
        terms = dict.fromkeys(terms) | grams
    return [crc32(term.encode("utf-8", "surrogatepass")) % HASHES for term in terms]


def text_terms(text: str | None) -> np.ndarray:
    """Distinct hashed terms of a text."""
    return np.unique(np.array([t for chunk in set((text or "").split()) for t in word_terms(chunk)], dtype=np.int32))


@dataclass
class FactorizationMachine:
    """Scores sets of terms; ``terms`` are sorted hashes, with a weight and a vector each."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    _known: Memo = field(default_factory=Memo, repr=False)

    def raw(self, present: np.ndarray) -> float:
        """Log-odds for places in ``terms``."""
        vectors = self.vectors[present]
        pairs = (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum() / 2
        return self.bias + self.weights[present].sum() + pairs

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Chance that each text is toxic. Words without a term of the model cost one lookup."""
        place = {term: at for at, term in enumerate(self.terms.tolist())}
        raw = np.full(len(texts), self.bias)
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            split = [set((t or "").split()) for t in texts[start : start + TEXTS_AT_ONCE]]
            for chunk in self._known.unknown(split):
                self._known.young[chunk] = [place[t] for t in word_terms(chunk) if t in place]
            for at, words in enumerate(split, start):
                present = {t for found in map(self._known.young.__getitem__, words) if found for t in found}
                if present:
                    raw[at] = self.raw(np.fromiter(present, dtype=np.int64, count=len(present)))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _evidence(texts: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each term of the texts with its log-likelihood ratio; 0 where it is no more frequent in toxic ones."""
    every, seen = np.unique(np.concatenate(texts), return_counts=True)
    none = np.zeros(0, dtype=every.dtype)
    in_toxic, times = np.unique(np.concatenate([none, *[t for t, is_toxic in zip(texts, toxic) if is_toxic]]), return_counts=True)
    bad = np.zeros(len(every))
    bad[np.searchsorted(every, in_toxic)] = times
    part = lambda observed, expected: observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
    rate = toxic.mean()
    misses, others = toxic.sum() - bad, len(texts) - toxic.sum() - (seen - bad)
    ratio = 2 * (part(bad, seen * rate) + part(seen - bad, seen * (1 - rate)) + part(misses, (len(texts) - seen) * rate) + part(others, (len(texts) - seen) * (1 - rate)))
    return every, np.where(bad > seen * rate, ratio, 0.0)


def telling_terms(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Terms that tell toxic texts by themselves, and the partners that they tell more with.

    A partner may be as frequent in clean texts as in toxic ones, like the name of
    a group: what counts is how often texts with both terms are toxic, against
    those with the telling term alone.
    """
    every, ratio = _evidence(texts, toxic)
    telling = every[ratio >= EVIDENCE]
    with_term: dict[int, list[int]] = {term: [] for term in telling.tolist()}
    for row, terms in enumerate(texts):
        for term in terms[np.isin(terms, telling)].tolist():
            with_term[term].append(row)
    found = [telling]
    for rows in with_term.values():
        partners, ratio = _evidence([texts[row] for row in rows], toxic[rows])
        found.append(partners[ratio >= PAIR_EVIDENCE])
    return np.unique(np.concatenate(found))


def fit(texts: list[np.ndarray], toxic: np.ndarray, factors: int = 8, steps: int = 400, rate: float = 0.05, decay: float = 2e-5, vector_decay: float = 2e-3, seed: int = 0) -> FactorizationMachine:
    """Fit by logistic loss with Adam on all rows; ``texts`` are arrays of distinct terms.

    Vectors decay faster than weights, so a term that tells by itself needs no partner.
    """
    terms = telling_terms(texts, toxic)
    found = [np.searchsorted(terms, t[np.isin(t, terms)]) for t in texts]
    rows = np.repeat(np.arange(len(texts)), [len(f) for f in found])
    places = np.concatenate(found).astype(np.int64)
    draw = np.random.default_rng(seed)
    share = min(max(toxic.mean(), 1e-3), 1 - 1e-3)
    values = [np.array([np.log(share / (1 - share))]), np.zeros(len(terms)), draw.normal(0, 0.05, (len(terms), factors))]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    summed = lambda index, weights, size: np.bincount(index, weights=weights, minlength=size)
    for step in range(1, steps + 1):
        bias, weights, vectors = values
        sums = np.stack([summed(rows, vectors[places, k], len(texts)) for k in range(factors)], axis=1)
        squares = summed(rows, (vectors**2).sum(axis=1)[places], len(texts))
        raw = bias[0] + summed(rows, weights[places], len(texts)) + ((sums**2).sum(axis=1) - squares) / 2
        miss = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic) / len(texts)
        pull = lambda k: miss[rows] * (sums[rows, k] - vectors[places, k])  # one factor at a time, to save memory
        slopes = [
            np.array([miss.sum()]),
            summed(places, miss[rows], len(terms)) + decay * weights,
            np.stack([summed(places, pull(k), len(terms)) for k in range(factors)], axis=1) + vector_decay * vectors,
        ]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            values[k] = values[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return FactorizationMachine(terms, float(values[0][0]), values[1], values[2])


def learn_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, fold_no: int = 2, most: int = 12_000) -> FactorizationMachine | None:
    """Fit on at most ``most`` judged texts outside the held-out fold; None if there are none."""
    judged = labels.filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"), folds, fold_no))
    judged = judged.select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
    samples = judged.join(F.broadcast(sample_ids(judged, most)), "doc_id", "left_semi")

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "terms": [text_terms(t) for t in batch["text"]]})

    rows = texts_of(docs, samples).mapInPandas(terms, "doc_id bigint, toxic int, terms array<int>").toPandas()
    rows = rows[rows["terms"].map(len) > 0].sort_values("doc_id", kind="stable")
    if not len(rows):
        return None
    return fit([np.asarray(t) for t in rows["terms"]], rows["toxic"].to_numpy(dtype=float))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, fold_no: int = 2, threshold: float = 0.3) -> DataFrame:
    """Toxicity of each whole text: doc_id, held_out, score, predicted (1 from ``threshold``).

    Texts without words, null ones included, get the model's score for no terms;
    without any judged text all score 0. Repeated rows score alike; other
    columns are dropped.
    """
    model = learn_toxicity(docs, labels, folds, fold_no)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.scores(batch.tolist()) if len(batch) else np.zeros(0))

    out = held_out(F.col("doc_id"), folds, fold_no).alias("held_out")
    scored = docs.select("doc_id", out, (score("text") if model else F.lit(0.0)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
