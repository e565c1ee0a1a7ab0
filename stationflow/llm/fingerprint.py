"""Document fingerprints by one-permutation MinHash.

All byte shingles of a text are hashed once. The top bits of a hash choose its
bin, and each bin keeps its smallest hash. Empty bins borrow from bins that a
second hash picks (optimal densification), and the low bits of all bins are
packed into a short string. Unequal bins still agree by chance in their few
bits, which the likeness of two fingerprints corrects for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.order import occurring_first_ids, range_of
from stationflow.llm.shingles import mix

COMPARED = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


@dataclass(frozen=True)
class Fingerprinter:
    """Settings of the fingerprints: their bins, bits per bin (4 or 8) and shingle bytes."""

    bins: int = 256
    bits: int = 4
    shingle: int = 12

    def hashes(self, text: str) -> np.ndarray:
        """A hash for each run of ``shingle`` (8 to 16) bytes; a shorter text is one run."""
        raw = text.encode("utf-8", "surrogatepass")
        if len(raw) < self.shingle:
            digest = hashlib.blake2b(raw, digest_size=8).digest()
            return np.frombuffer(digest, dtype=np.uint64) if raw else np.zeros(0, dtype=np.uint64)
        eight = np.frombuffer(raw, dtype=np.uint8).astype(np.uint64)
        for width in (1, 2, 4):
            eight = eight[:-width] | eight[width:] << np.uint64(8 * width)
        rest = self.shingle - 8
        first, last = eight[: len(eight) - rest], eight[rest:]
        return mix(mix(first) + last)

    def sketch(self, text: str | None) -> np.ndarray | None:
        """The low bits of each bin's smallest hash; None for an empty text."""
        hashes = self.hashes(text or "")
        if not len(hashes):
            return None
        empty = np.uint64(np.iinfo(np.uint64).max)
        least = np.full(self.bins, empty)
        np.minimum.at(least, (hashes >> np.uint64(40)) % np.uint64(self.bins), hashes)
        filled = least != empty
        todo, attempt = np.flatnonzero(~filled), 0
        while len(todo):
            attempt += 1
            picked = mix(todo.astype(np.uint64) * np.uint64(65_537) + np.uint64(attempt << 32)) % np.uint64(self.bins)
            found = filled[picked]
            least[todo[found]] = least[picked[found]]
            todo = todo[~found]
        return (least & np.uint64((1 << self.bits) - 1)).astype(np.uint8)

    def pack(self, sketch: np.ndarray | None) -> str:
        """Hexadecimal fingerprint; an empty text has an empty one."""
        if sketch is None:
            return ""
        return (sketch if self.bits == 8 else sketch[::2] << 4 | sketch[1::2]).tobytes().hex()

    def likeness(self, one: np.ndarray | None, other: np.ndarray | None) -> float:
        """Estimated Jaccard similarity, 0 to 1. Empty texts are like each other alone."""
        if one is None or other is None:
            return float(one is other)
        by_chance = 2.0**-self.bits
        return max(0.0, (float(np.mean(one == other)) - by_chance) / (1 - by_chance))


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the start of the following one."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def compare_fingerprints(docs: DataFrame, printer: Fingerprinter = Fingerprinter()) -> DataFrame:
    """Fingerprint each text and an edited version of it, and compare.

    The edited version ends in the start of the next document by ascending
    doc_id; the first follows the last. near_edited and near_next are the
    likenesses to the edited text and to the next document. Null texts count as
    empty. Rows without an id have no place in the order and are left out;
    repeated ids follow each other in any order. Other columns are dropped.

    The texts are dealt once, by ranges of ids. The first document of a range
    also goes to the range before it, where it only serves as the next one.
    """
    firsts = occurring_first_ids(docs)
    if not firsts:
        return docs.sparkSession.createDataFrame([], COMPARED)
    here = range_of(firsts, F.col("doc_id"))
    place = lambda part, follows: F.struct(part.cast("int").alias("part"), F.lit(follows).alias("follows"))
    before = F.pmod(here - 1, F.lit(len(firsts)))
    places = F.when(
        F.array_contains(F.array(*[F.lit(x).cast("bigint") for x in firsts]), F.col("doc_id")),
        F.array(place(here, False), place(before, True)),
    ).otherwise(F.array(place(here, False)))
    dealt = (
        docs.filter("doc_id is not null")
        .select("doc_id", "text", F.explode(places).alias("place"))
        .select("doc_id", "text", "place.*")
        .repartition("part")
        .sortWithinPartitions("part", "follows", "doc_id")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last document, until the next one is known
        for batch in batches:
            rows = []
            for doc_id, text, part, follows in zip(*(column.to_pylist() for column in batch.columns)):
                text = text or ""
                if waiting is None and follows:
                    continue  # a repeated first document
                sketch = printer.sketch(text)
                if waiting is not None:
                    last_id, last_text, last_sketch = waiting
                    new = edited(last_text, text)
                    new_sketch = printer.sketch(new)
                    rows.append((
                        last_id, len(last_text), hashlib.sha256(new.encode("utf-8", "surrogatepass")).hexdigest(),
                        printer.pack(last_sketch), printer.pack(new_sketch),
                        printer.likeness(last_sketch, new_sketch), printer.likeness(last_sketch, sketch),
                    ))
                waiting = None if follows else (doc_id, text, sketch)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=names)

    names = [field.split()[0] for field in COMPARED.split(", ")]
    return dealt.mapInArrow(compare, COMPARED)
