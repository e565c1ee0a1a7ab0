"""Language identification that follows a text as it switches language.

Each word is scored for every learned language by its letter trigrams. The
script of its letters first narrows the candidates. The Viterbi path over the
words then labels spans: a change of language must gain more than a penalty, so
a stray loan word doesn't break a span.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.sampling import held_out, sample_ids, texts_of

#: First code point of each script range; letters before the first are Latin.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0E00, "Thai"),
    (0x0E80, "Lao"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "Latin"), (0x3040, "Kana"), (0x3400, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Han"),
)
UNKNOWN = "und"

TRIGRAMS = 1 << 15
#: Log-probability that a change of language must gain.
SWITCH_PENALTY = 15.0
#: A language uses a script if so large a share of its words do.
SCRIPT_SHARE = 0.01
#: Chunks that a worker keeps scores of before it starts afresh, and texts labelled side by side.
REMEMBERED = 400_000
DOCS_AT_ONCE = 1_000

_STARTS = [start for start, _ in SCRIPTS]
_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT_NO = [_NAMES.index(name) for _, name in SCRIPTS]
# Fractions, superscripts and circled or Roman numbers: \w takes them for letters.
_NUMBER_SIGNS = "".join(c for c in map(chr, range(sys.maxunicode)) if c.isnumeric() and not (c.isalpha() or c.isdecimal()))
_NOT_LETTERS = re.compile(rf"[\W\d_{_NUMBER_SIGNS}]+")
_LETTER = re.compile(rf"[^\W\d_{_NUMBER_SIGNS}]")

LABELLED = "lang_pred string, score double, spans array<struct<lang:string,words:int>>"


def _trigram_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of all words, with a blank at both ends, and where each word starts."""
    text = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = ((text[:-2] * np.uint32(0x9E3779B1) ^ text[1:-1]) * np.uint32(0x85EBCA6B) ^ text[2:]) * np.uint32(0xC2B2AE35)
    lengths = np.array([len(w) + 1 for w in words])
    return (codes >> np.uint32(17)).astype(np.int64) % TRIGRAMS, np.cumsum(lengths) - lengths


def _scripts(words: list[str]) -> np.ndarray:
    return np.array([_SCRIPT_NO[bisect_right(_STARTS, ord(w[0])) - 1] for w in words], dtype=np.int64)


def trigram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How often each trigram and each script occur in the words of some texts."""
    words = [w for text in texts for w in (_NOT_LETTERS.sub("", c) for c in text.lower().split()) if w]
    if not words:
        return np.zeros(TRIGRAMS, np.int64), np.zeros(len(_NAMES), np.int64)
    codes, _ = _trigram_codes(words)
    return np.bincount(codes, minlength=TRIGRAMS), np.bincount(_scripts(words), minlength=len(_NAMES))


class LanguageLabeller:
    """Scores words for the learned languages and finds the best path over them."""

    def __init__(self, languages: list[str], trigrams: np.ndarray, scripts: np.ndarray) -> None:
        """Counts come with a row for each language."""
        self.languages = languages
        smooth = trigrams + 0.5
        self.logs = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32).T
        used = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        self.excluded = np.where(used | ~used.any(axis=0), 0, -1e4).astype(np.float32).T
        self.places: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        self.places.clear()
        self.scores = np.zeros((1, len(self.languages)), dtype=np.float32)  # row 0: no letters
        self.letters = np.zeros(1, dtype=np.int32)

    def _learn(self, chunks: list[str]) -> None:
        words = [_NOT_LETTERS.sub("", c.lower()) for c in chunks]
        told = [(c, w) for c, w in zip(chunks, words) if w]
        self.places.update(dict.fromkeys(chunks, 0))
        if not told:
            return
        codes, starts = _trigram_codes([w for _, w in told])
        scores = np.add.reduceat(self.logs[codes], starts) + self.excluded[_scripts([w for _, w in told])]
        self.places.update({c: len(self.letters) + i for i, (c, _) in enumerate(told)})
        self.scores = np.concatenate([self.scores, scores - scores.max(axis=1, keepdims=True)])
        self.letters = np.concatenate([self.letters, np.array([len(w) for _, w in told], dtype=np.int32)])

    def label(self, texts: list[str | None]) -> Iterator[tuple[str, float, list[dict]]]:
        """Main language, its share of the letters, and the spans of each text."""
        for at in range(0, len(texts), DOCS_AT_ONCE):
            split = [(t or "").split() for t in texts[at : at + DOCS_AT_ONCE]]
            if len(self.places) > REMEMBERED:
                self._forget()
            self._learn(list(set().union(*split).difference(self.places)))
            rows = [np.fromiter(map(self.places.__getitem__, s), dtype=np.int64, count=len(s)) for s in split]
            for places, path in zip(rows, self._paths(rows)):
                letters = np.bincount(path, weights=self.letters[places], minlength=len(self.languages) + 1)
                if not letters.sum():
                    yield UNKNOWN, 0.0, []
                    continue
                best = int(letters.argmax())
                cuts = np.flatnonzero(np.diff(path, prepend=-1))
                spans = zip(path[cuts].tolist(), np.diff(cuts, append=len(path)).tolist())
                spans = [{"lang": self.languages[k], "words": n} for k, n in spans]
                yield self.languages[best], float(letters[best] / letters.sum()), spans

    def _paths(self, rows: list[np.ndarray]) -> list[np.ndarray]:
        """Viterbi paths of many texts side by side, longest first, one word a step."""
        lengths = np.array([len(r) for r in rows])
        order = np.argsort(-lengths, kind="stable")
        flat = np.concatenate([rows[i] for i in order]) if len(rows) else np.zeros(0, np.int64)
        sizes = lengths[order]
        starts = np.cumsum(sizes) - sizes
        stay = np.zeros((len(flat), len(self.languages)), dtype=bool)
        leader = np.zeros(len(flat), dtype=np.int16)  # best language before each word
        best = np.zeros((len(rows), len(self.languages)), dtype=np.float32)
        active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
        for step, n in enumerate(active.tolist()):
            at = starts[:n] + step
            now = best[:n]
            leader[at] = now.argmax(axis=1)
            changed = now.max(axis=1, keepdims=True) - SWITCH_PENALTY
            stay[at] = now >= changed
            now = np.maximum(now, changed) + self.scores[flat[at]]
            best[:n] = now - now.max(axis=1, keepdims=True)
        path = np.zeros(len(flat), dtype=np.int64)
        state = best.argmax(axis=1)
        for step in range(len(active) - 1, -1, -1):
            n = active[step]
            at = starts[:n] + step
            path[at] = state[:n]
            state[:n] = np.where(stay[at, state[:n]], state[:n], leader[at])
        found: list[np.ndarray] = [path[:0]] * len(rows)
        for i, start, size in zip(order.tolist(), starts.tolist(), sizes.tolist()):
            found[i] = path[start : start + size]
        return found


def learn_languages(docs: DataFrame, folds: int = 4, fold_no: int = 2, most: int = 20_000) -> LanguageLabeller:
    """Learn from the texts and languages of at most ``most`` documents outside the held-out fold.

    Rows without text, language or id teach nothing. Each task counts its own
    texts, and one row of sums per language comes to the driver.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id"), folds, fold_no))
    chosen = docs.select("doc_id", "text", "lang").join(F.broadcast(sample_ids(known, most)), "doc_id", "left_semi")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.dropna(subset=["lang", "text"]).groupby("lang"):
                for kind, counts in enumerate(trigram_counts(rows["text"].tolist())):
                    seen = np.flatnonzero(counts)
                    yield pd.DataFrame({"lang": lang, "kind": kind, "code": seen, "n": counts[seen]})

    counts = chosen.mapInPandas(count, "lang string, kind int, code int, n bigint")
    sums = counts.groupBy("lang", "kind", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    tables = []
    for kind, size in enumerate((TRIGRAMS, len(_NAMES))):
        table = np.zeros((len(languages), size), dtype=np.int64)
        part = sums[sums["kind"] == kind]
        table[np.searchsorted(languages, part["lang"]) if len(part) else [], part["code"].astype(int)] = part["n"]
        tables.append(table)
    return LanguageLabeller(languages, *tables)


def label_column(labeller: LanguageLabeller):
    """A column function: text to lang_pred, score and spans."""
    if not labeller.languages:
        return lambda text: F.from_json(F.lit(f'{{"lang_pred":"{UNKNOWN}","score":0.0,"spans":[]}}'), LABELLED)

    @F.pandas_udf(LABELLED)
    def labels(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame(labeller.label(batch.tolist()), columns=["lang_pred", "score", "spans"])

    return labels


def _letters_column():
    """A column function: whether a text has letters."""

    @F.pandas_udf("boolean")
    def letters(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([bool(_LETTER.search(t or "")) for t in batch], dtype=bool)

    return letters


def identify_languages(docs: DataFrame, folds: int = 4, fold_no: int = 2) -> DataFrame:
    """Language of each whole text: doc_id, held_out, lang_pred, score and the spans.

    Texts that are null or have no letters are ``und`` with score 0. Repeated
    rows are labelled alike; other columns are dropped.
    """
    labels = label_column(learn_languages(docs, folds, fold_no))
    out = held_out(F.col("doc_id"), folds, fold_no).alias("held_out")
    return docs.select("doc_id", out, labels("text").alias("found")).select("doc_id", "held_out", "found.*")


def keep_identified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents with one main language, which at least that share of their letters is in.

    Learns from all labelled documents. Texts that are null or have no letters go.
    If no language could be learnt, nothing tells the others apart and all of them stay.
    """
    labeller = learn_languages(docs, fold_no=-1)
    if not labeller.languages:
        return docs.filter(_letters_column()(F.col("text")))
    found = label_column(labeller)(F.col("text"))
    return docs.filter((found["lang_pred"] != UNKNOWN) & (found["score"] >= least))
