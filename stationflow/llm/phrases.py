"""Mine collocations per language by dynamic itemset counting.

The texts are dealt into shards that are scanned in turn, round after round.
Words are counted from the first scan on. A longer phrase joins the counting as
soon as both of its parts, without its last and without its first word, have
reached the threshold; it is then counted until it has reached the threshold
too, or through one full cycle of shards. Lengths are thus counted side by side,
instead of one pass over the corpus for each.

Most phrases are rare, so these scans count short marks of phrases, not their
words. Which marks have reached the threshold, and after which scan, is kept in
a table of fixed size: each marks two cells, and a phrase starts with the later
of the scans at which its parts' cells were marked. Phrases that share a mark or
cells with others may be counted for nothing; none that is frequent is missed.
A last scan counts those that are left by their words, exactly.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.session import new_run_folder

#: Words in the longest phrase.
LONGEST = 4
#: Cells in the table of phrases that have reached the threshold; a power of two, one byte each.
#: The fuller the table, the more rare phrases share both cells with frequent ones and are counted for nothing.
CELL_BITS = 25
CELLS = 1 << CELL_BITS
#: Mark of a cell that no phrase has reached.
NEVER = 255
#: A phrase's mark in the counts is so many bits of its code.
MARK_BITS = 40
#: Words counted together in a task; more need more memory and leave fewer partial counts.
WORDS_AT_ONCE = 1 << 21
#: Bytes of a text split into words at a time.
BYTES_AT_ONCE = 1 << 22

UNKNOWN = "und"
#: ``last``: phrases that have now been counted through a full cycle, and take no part in later scans.
COUNTS = "words int, mark bigint, count bigint, last boolean"
#: Counts by words; with ``words`` 0, the number of all words of the language.
PHRASES = "lang string, words int, phrase string, count bigint"

_BREAK = b"."
_CLEAN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", _BREAK * 10 + b" ")


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly."""
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return codes ^ (codes >> np.uint64(29))


class Counter:
    """Counts the phrases that are due at one scan, over a bounded number of words at a time.

    Without ``shards`` it counts all phrases that have reached the threshold, by their words.
    """

    def __init__(self, cells: np.ndarray, scan: int, shards: int | None = None) -> None:
        self.cells, self.scan, self.shards = cells, scan, shards
        self._restart()

    def _restart(self) -> None:
        self.number = itertools.count(1)
        self.ids: dict[str, dict[bytes, int]] = {}  # by language; 0 is the end of a piece
        self.runs: list[np.ndarray] = []
        self.size = 0

    def add(self, lang: str, text: bytes) -> Iterator[pa.RecordBatch]:
        """Take one text; yields counts whenever enough words have come together."""
        if lang not in self.ids:
            self.ids[lang] = defaultdict(self.number.__next__, {_BREAK: 0})
        text, at = text.lower().translate(_CLEAN), 0
        while at < len(text):
            stop = text.find(b" ", at + BYTES_AT_ONCE)
            stop = len(text) if stop < 0 else stop
            words = text[at:stop].replace(_BREAK, b" . ").split()
            self.runs.append(np.fromiter(map(self.ids[lang].__getitem__, words), np.int64, len(words)))
            self.size += len(words)
            at = stop
        self.runs.append(np.zeros(1, np.int64))
        if self.size >= WORDS_AT_ONCE:
            yield from self.close()

    def _reached(self, codes: np.ndarray) -> np.ndarray:
        """The scan from which on each phrase counts as frequent."""
        mask = np.uint64(len(self.cells) - 1)
        return np.maximum(self.cells[codes & mask], self.cells[(codes >> np.uint64(MARK_BITS - CELL_BITS)) & mask]).astype(np.int16)

    def close(self) -> Iterator[pa.RecordBatch]:
        """Counts of all due phrases in the words taken so far."""
        if not self.size:
            return
        run, languages, size = np.concatenate(self.runs), self.ids, next(self.number)
        self._restart()
        seeds = np.zeros(size, np.uint64)
        for lang, ids in languages.items():
            seed = xxhash.xxh64_intdigest(lang)
            seeds[list(ids.values())] = [xxhash.xxh64_intdigest(word, seed) for word in ids]
        names = _Names(languages, size) if self.shards is None else None
        if names:
            yield names.sizes(run)

        # Of the phrase that begins at each place: its code, and the scan from which on it is counted.
        codes, starts = _mixed(seeds)[run], np.where(run > 0, 0, NEVER)
        for length in range(1, LONGEST + 1):
            begun = np.flatnonzero(starts <= self.scan)
            if length > 1:
                longer = codes[begun] * np.uint64(3) + seeds[run[begun + length - 1]]
                codes[begun] = _mixed(longer)
            reached = self._reached(codes[begun])
            if names:
                yield names.counts(run, begun[reached <= self.scan], length)
            else:
                open_ones = (starts[begun] > self.scan - self.shards) & (reached > self.scan)
                ending = starts[begun] == self.scan - self.shards + 1
                for last in (False, True):
                    due = codes[begun[open_ones & (ending == last)]] & np.uint64((1 << MARK_BITS) - 1)
                    marks, counts = np.unique(due, return_counts=True)
                    columns = np.full(len(marks), length, np.int32), marks.astype(np.int64), counts.astype(np.int64), np.full(len(marks), last)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["words", "mark", "count", "last"])
            since = np.full(len(run) + 1, NEVER, np.int16)
            # Cells shared with others may be marked before this phrase was begun; longer ones begin no earlier than it.
            since[begun] = np.maximum(reached, starts[begun])
            starts = np.maximum(since[:-1], since[1:])


class _Names:
    """The words behind the numbers of one run."""

    def __init__(self, languages: dict[str, dict[bytes, int]], size: int) -> None:
        words, langs = [b""] * size, [""] * size
        for lang, ids in languages.items():
            for word, at in ids.items():
                words[at], langs[at] = word, lang
        self.words, self.langs = pa.array(words, pa.binary()).cast(pa.string()), pa.array(langs)
        self.numbers = {lang: [at for at in ids.values() if at] for lang, ids in languages.items()}

    @staticmethod
    def _batch(langs: pa.Array, length: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        columns = [langs, pa.array(np.full(len(langs), length, np.int32)), phrases, pa.array(counts.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "words", "phrase", "count"])

    def sizes(self, run: np.ndarray) -> pa.RecordBatch:
        """Number of words in each language."""
        counts = np.bincount(run, minlength=len(self.words))
        totals = np.array([counts[at].sum() for at in self.numbers.values()])
        return self._batch(pa.array(list(self.numbers), pa.string()), 0, pa.array([""] * len(totals), pa.string()), totals)

    def counts(self, run: np.ndarray, begun: np.ndarray, length: int) -> pa.RecordBatch:
        """Occurrences of each distinct phrase that begins at the given places."""
        codes = run[begun]
        for nth in range(1, length):  # number the distinct beginnings anew, so that codes stay small
            codes = np.unique(codes, return_inverse=True)[1] * len(self.words) + run[begun + nth]
        _, first, counts = np.unique(codes, return_index=True, return_counts=True)
        at = begun[first]
        parts = [self.words.take(pa.array(run[at + nth])) for nth in range(length)]
        phrases = pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]
        return self._batch(self.langs.take(pa.array(run[at])), length, phrases, counts)


def _scan(texts: DataFrame, cells: np.ndarray, scan: int, shards: int | None, schema: str, folder: str) -> None:
    """Store the partial counts of one scan."""
    shared = texts.sparkSession.sparkContext.broadcast(cells)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value, scan, shards)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                yield from counter.add(lang, text.as_py())
        yield from counter.close()

    texts.select("lang", "text").mapInArrow(count, schema).write.option("compression", "zstd").parquet(folder)
    shared.destroy()


def reached_cells(counts: DataFrame, least: int, size: int = CELLS) -> np.ndarray:
    """Numbers of the cells of all marks counted ``least`` times; their bits reach the driver, never the marks."""
    frequent = counts.groupBy("mark").agg(F.sum("count").alias("count")).filter(F.col("count") >= least)
    both = [code.bitwiseAND(F.lit(size - 1)) + 1 for code in (F.col("mark"), F.shiftright("mark", MARK_BITS - CELL_BITS))]
    cell = frequent.select(F.explode(F.array(*both)).alias("cell"))
    bits = cell.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")))
    found = [np.zeros(0, np.int64)]
    for bucket, bitmap in bits.collect():
        places = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little"))
        found.append((bucket - 1) * 8 * len(bitmap) + places)
    return np.concatenate(found)


def count_phrases(docs: DataFrame, least: int = 30, shards: int = 2, size: int = CELLS) -> DataFrame:
    """Every phrase of up to four words that occurs ``least`` times in its language.

    Returns lang, words (length), phrase and count; with ``words`` 0, the number of
    all words of the language. The table is stored in the shared folder. ``size``
    is the number of cells, a power of two; fewer cells cost time, not phrases.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "phrases")
    texts = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"),
    )
    stored = lambda first, last: spark.read.schema(COUNTS).parquet(*[f"{folder}/scan-{s}" for s in range(first, last)])
    cells, scan, last = np.full(size, NEVER, np.uint8), 0, shards - 1
    while scan <= last:
        _scan(texts.filter(F.col("shard") == scan % shards), cells, scan, shards, COUNTS, f"{folder}/scan-{scan}")
        scan += 1
        # What is counted now was begun within the last cycle, so older scans hold none of it.
        counts = stored(scan - 1, scan)
        if scan > 1 and shards > 1:
            counts = counts.unionByName(stored(max(0, scan - shards), scan - 1).filter(~F.col("last")))
        reached = reached_cells(counts.filter(F.col("words") < LONGEST), least, size)
        new = reached[cells[reached] == NEVER]
        if len(new):
            cells[new] = scan
            last = scan + shards - 1
    reached = reached_cells(stored(0, scan).filter(F.col("words") == LONGEST), least, size)
    cells[reached[cells[reached] == NEVER]] = scan

    _scan(texts, cells, scan, None, PHRASES, f"{folder}/named")
    totals = spark.read.schema(PHRASES).parquet(f"{folder}/named").groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
    totals.filter((F.col("words") == 0) | (F.col("count") >= least)).write.parquet(f"{folder}/frequent")
    return spark.read.schema(PHRASES).parquet(f"{folder}/frequent")


def _wide(count: Column) -> Column:
    return count.cast("decimal(20,0)")


def _part(first: int, last: int) -> Column:
    """Words ``first`` to ``last`` of a phrase, from 1."""
    return F.array_join(F.slice("parts", first, last - first + 1), " ")


def _cuts(words: int) -> Column:
    return F.array(*[
        F.struct(F.lit(k).alias("cut"), F.array(_part(1, k), _part(k + 1, words)).alias("halves")) for k in range(1, words)
    ])


def _inner(words: int) -> Column:
    """All runs of two or more words within a phrase, without itself."""
    return F.array(*[_part(i, j) for i in range(1, words) for j in range(i + 1, words + 1) if j - i + 1 < words])


def mine_phrases(docs: DataFrame, least: int = 30, most: int = 2000, covered: int = 80, shards: int = 2) -> DataFrame:
    """The strongest collocations of each language: phrases of two to four words.

    Words are what white space parts within pieces between punctuation marks and
    line ends, A-Z in lower case. A phrase occurring ``a`` times, at least
    ``least``, is cut in two at each place; with ``l`` and ``r`` occurrences of
    the halves it scores 2,000,000 a / (l + r), rounded down, at its weakest
    cut, the first of those that tie. Phrases of which ``covered`` per cent or more
    lie within one longer phrase are left out. Each language's first ``most``
    come by score, frequency and phrase.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    Null languages count as ``und``, null and empty texts hold no words,
    repeated rows count each time, texts of any length are read whole, other
    columns play no part. An empty table gives no rows.
    """
    counts = count_phrases(docs, least, shards)
    sizes = counts.filter("words = 0").select("lang", F.col("count").alias("n"))
    frequent = counts.filter("words > 0").select("lang", "phrase", "words", F.col("count").alias("a"))
    phrases = frequent.filter("words > 1").withColumn("parts", F.split("phrase", " "))

    by_length = lambda shape: F.when(F.col("words") == 2, shape(2)).when(F.col("words") == 3, shape(3)).otherwise(shape(LONGEST))
    cuts = phrases.select("lang", "phrase", "a", F.explode(by_length(_cuts)).alias("at"))
    halves = cuts.select("lang", F.col("phrase").alias("whole"), "a", "at.cut", F.posexplode("at.halves").alias("side", "phrase"))
    known = frequent.select("lang", "phrase", F.col("a").alias("half"))
    halves = halves.join(known, ["lang", "phrase"]).groupBy("lang", F.col("whole").alias("phrase"), "a", "cut")
    halves = halves.agg(F.max(F.when(F.col("side") == 0, F.col("half"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("half"))).alias("r"))
    scored = halves.withColumn("all", _wide(F.col("l")) + _wide(F.col("r")))
    scored = scored.withColumn("times", _wide(F.col("a")) * F.lit(2_000_000)).withColumn("score", F.expr("times div all"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))

    inner = phrases.filter("words > 2").select("lang", F.explode(by_length(_inner)).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(inner, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (_wide(F.col("longer")) * 100 < _wide(F.col("a")) * covered)
    )
    kept = kept.select("lang", "phrase", "a", "at.l", "at.r", "at.score")

    # The best of each slice first, so that no task ranks all phrases of a language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    sliced = kept.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = sliced.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).filter(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.filter(F.col("rank") <= most).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
