"""Token ids on disk as directly addressable codes.

An id is split into chunks of bits, lowest first. Level 0 holds the first chunk
of every id; a bitmap marks the ids that go on, whose next chunks make up the
next level, and so on. The place of an id in the next level is the number of
marks before it, which a directory of running counts gives at once. So any id
can be read without decoding its neighbours, though small ids take less room.

A store is a Parquet folder with one row per block: a run of whole documents in
ascending order of id, with the first id, each document's end, and the levels.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationflow.llm.bpe import chunks
from stationflow.llm.memo import Memo
from stationflow.llm.order import first_ids, range_of
from stationflow.session import new_run_folder

#: Bits of an id in each level; 16 bits hold a vocabulary of 65,536.
LEVEL_BITS = (8, 8, 16)
#: Marks between two entries of the rank directory.
RANK_STEP = 512
#: A block is closed at the first document that brings it to so many ids.
BLOCK_IDS = 1 << 20

STORED = "part int, block int, doc_ids binary, ends binary, levels array<binary>, marks array<binary>, ranks array<binary>"


class Codes:
    """The directly addressable codes of one block of ids."""

    def __init__(self, levels: list[bytes], marks: list[bytes], ranks: list[bytes]) -> None:
        self.levels = [np.frombuffer(x, dtype=t) for x, t in zip(levels, (np.uint8, np.uint8, np.uint16))]
        self.marks = [np.frombuffer(x, dtype=np.uint8) for x in marks]
        self.ranks = [np.frombuffer(x, dtype=np.uint32) for x in ranks]

    @staticmethod
    def encode(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        """Levels, continuation bitmaps and rank directories of some ids below 2^32."""
        levels, marks, ranks = [], [], []
        rest = ids.astype(np.uint32)
        for bits, kind in zip(LEVEL_BITS, (np.uint8, np.uint8, np.uint16)):
            levels.append((rest & np.uint32((1 << bits) - 1)).astype(kind).tobytes())
            if len(levels) == len(LEVEL_BITS):
                break
            rest = rest >> np.uint32(bits)
            goes_on = rest > 0
            marks.append(np.packbits(goes_on).tobytes())
            before = np.zeros(len(rest) + 1, np.uint32)
            np.cumsum(goes_on, dtype=np.uint32, out=before[1:])
            ranks.append(before[::RANK_STEP].tobytes())
            rest = rest[goes_on]
        return levels, marks, ranks

    def __len__(self) -> int:
        return len(self.levels[0])

    def __getitem__(self, at: int) -> int:
        """One id, without decoding any other."""
        value = shift = 0
        for level, codes in enumerate(self.levels):
            value |= int(codes[at]) << shift
            shift += LEVEL_BITS[level]
            if level == len(self.marks) or not self.marks[level][at >> 3] >> (7 - (at & 7)) & 1:
                return value
            start = at - at % RANK_STEP
            bits = np.unpackbits(self.marks[level][start >> 3 : (at >> 3) + 1])[: at - start]
            at = int(self.ranks[level][at // RANK_STEP]) + int(bits.sum())
        return value

    def all(self) -> np.ndarray:
        """All ids in order."""
        values = self.levels[-1].astype(np.uint32)
        for level in reversed(range(len(self.marks))):
            codes = self.levels[level].astype(np.uint32)
            goes_on = np.unpackbits(self.marks[level])[: len(codes)].astype(bool)
            codes[goes_on] |= values << np.uint32(LEVEL_BITS[level])
            values = codes
        return values


#: Texts whose new chunks are learnt together. Most chunks are rare, and each is then learnt once for
#: so many texts. Only distinct chunks are held, so this takes little memory.
TEXTS_AT_ONCE = 2000
#: Chunks from which on a generation of the memory is full.
KNOWN_CHUNKS = 50_000
#: Words that the tokenizer gets at a time; its answer takes over a hundred bytes for each token.
WORDS_AT_ONCE = 10_000

#: Punctuation after a word; the tokenizer never joins it to letters.
_TAIL = ".,;:!?"


class _Known:
    """A tokenizer of the library, and the ids of white-space chunks that it has encoded."""

    by_file: dict[str, _Known] = {}

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ids, self.tails = Memo(KNOWN_CHUNKS), {"": b""}
        end, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if end and token.endswith(end)]] = True

    @classmethod
    def of(cls, definition: str) -> _Known:
        key = hashlib.sha256(definition.encode()).hexdigest()
        if key not in cls.by_file:
            cls.by_file[key] = cls(definition)
        return cls.by_file[key]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian 32-bit numbers; no token spans white space.

        Texts are split twice, which costs less than to keep the chunks of all.
        """
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts[at : at + TEXTS_AT_ONCE]
            self._learn(self.ids.unknown(map(chunks, some)))
            self.ids.old = {}  # what is common has been met again by now
            for text in some:
                yield b"".join(map(self.ids.young.__getitem__, chunks(text)))

    def _learn(self, new: list[str]) -> None:
        """Encode chunks; a word and the punctuation after it are encoded apart, so that each is learnt once."""
        young, old, whole, cut, rest = self.ids.young, self.ids.old, [], [], []
        for chunk in new:
            if _only_letters(chunk):
                whole.append(chunk)
                continue
            word = chunk.rstrip(_TAIL)
            if _only_letters(word):
                cut.append((chunk, word))
            else:
                rest.append(chunk)
        young.update(zip(whole, _in_parts(self._encode_words, whole)))
        words = [word for word in {word for _, word in cut}.difference(young) if word not in old]
        found = dict(zip(words, _in_parts(self._encode_words, words)))
        tails = list({chunk[len(word) :] for chunk, word in cut}.difference(self.tails))
        self.tails.update(zip(tails, self._encode_chunks(tails)))
        for chunk, word in cut:
            young[chunk] = (found.get(word) or young.get(word) or old[word]) + self.tails[chunk[len(word) :]]
        young.update(zip(rest, _in_parts(self._encode_chunks, rest)))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters alone, each of which ends with a token that ends a word."""
        if not words:
            return []
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words) or ends[-1] != len(ids):  # a letter became something else in lower case
            return self._encode_chunks(words)
        return _cut(ids, ends)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids of any chunks, encoded as the words of one text, which spares an object for each."""
        if not chunks:
            return []
        found = self.tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False)
        return _cut(np.array(found.ids, dtype="<u4"), np.searchsorted(np.array(found.word_ids), np.arange(1, len(chunks) + 1)))


def _only_letters(word: str) -> bool:
    """Also in lower case, where some letters become two, and the second may be none."""
    return word.isalpha() and (word.isascii() or word.lower().isalpha())


def _in_parts(encode: Callable[[list[str]], list[bytes]], pieces: list[str]) -> Iterator[bytes]:
    for at in range(0, len(pieces), WORDS_AT_ONCE):
        yield from encode(pieces[at : at + WORDS_AT_ONCE])


def _cut(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    raw, ends = ids.tobytes(), (4 * ends).tolist()
    return [raw[a:b] for a, b in zip([0, *ends], ends)]


def write_tokens(docs: DataFrame, tokenizer: Broadcast, folder: str, end_id: int) -> None:
    """Encode each whole text, append ``end_id``, and store the ids in order of doc_id.

    Null texts count as empty. Rows without an id have no place in the order
    and are left out; rows that repeat an id follow each other.
    """
    firsts = first_ids(docs)
    part = range_of(firsts, F.col("doc_id")) if firsts else F.lit(0)
    dealt = docs.filter("doc_id is not null").select(part.cast("int").alias("part"), "doc_id", "text")
    dealt = dealt.repartition("part").sortWithinPartitions("part", "doc_id", "text")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        known, end = _Known.of(tokenizer.value), np.array([end_id], dtype="<u4").tobytes()
        now, block, doc_ids, ids, size = None, 0, [], [], 0

        def close() -> pa.RecordBatch:
            flat = np.frombuffer(b"".join(ids), dtype="<u4")
            ends = np.cumsum([len(x) // 4 for x in ids]).astype("<u8")
            row = {"part": now, "block": block, "doc_ids": np.array(doc_ids, dtype="<i8").tobytes(), "ends": ends.tobytes()}
            row |= dict(zip(("levels", "marks", "ranks"), Codes.encode(flat)))
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            parts, batch_ids, texts = (column.to_pylist() for column in batch.columns)
            for at, doc_id, found in zip(parts, batch_ids, known.encode(texts)):
                if doc_ids and (at != now or size >= BLOCK_IDS):
                    yield close()
                    block = block + 1 if at == now else 0
                    doc_ids, ids, size = [], [], 0
                now = at
                doc_ids.append(doc_id)
                ids.append(found + end)
                size += len(ids[-1]) // 4
        if doc_ids:
            yield close()

    binaries = pa.list_(pa.binary())
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.binary()), ("ends", pa.binary()), ("levels", binaries), ("marks", binaries), ("ranks", binaries)])
    dealt.mapInArrow(blocks, STORED).write.mode("errorifexists").parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored document: doc_id, start (ids of all before it), n_tokens, ids_crc32.

    A block's start is the sum over the parts before its own, and over the
    blocks before it in its part; both come from the ends alone.
    """
    blocks = spark.read.schema(STORED).parquet(folder)
    lengths = blocks.select("part", "block", (F.octet_length(F.element_at("levels", 1))).cast("bigint").alias("length"))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    parts = lengths.groupBy("part").agg(F.sum("length").alias("length"))
    parts = parts.select("part", F.coalesce(F.sum("length").over(earlier(Window.orderBy("part"))), F.lit(0)).alias("part_start"))
    in_part = F.sum("length").over(earlier(Window.partitionBy("part").orderBy("block")))
    starts = lengths.select("part", "block", F.coalesce(in_part, F.lit(0)).alias("in_part")).join(parts, "part")
    starts = starts.select("part", "block", (F.col("part_start") + F.col("in_part")).alias("first"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = Codes(row["levels"], row["marks"], row["ranks"]).all().astype("<u4")
                ends = np.frombuffer(row["ends"], dtype="<u8").astype(np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                columns = (np.full(len(ends), row["part"]), np.full(len(ends), row["block"]), np.frombuffer(row["doc_ids"], dtype="<i8"), begins, ends - begins, sums)
                yield pa.RecordBatch.from_arrays([pa.array(x, type=t) for x, t in zip(columns, kinds)], names=names)

    kinds = (pa.int32(), pa.int32(), *[pa.int64()] * 4)
    names = ["part", "block", "doc_id", "begin", "n_tokens", "ids_crc32"]
    read = blocks.mapInArrow(documents, "part int, block int, doc_id bigint, begin bigint, n_tokens bigint, ids_crc32 bigint")
    return read.join(starts, ["part", "block"]).select("doc_id", (F.col("first") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def store_tokens(docs: DataFrame, tokenizer: Broadcast, end_id: int = 2) -> DataFrame:
    """Write the ids of all texts to a new store in the shared folder, and read it back."""
    folder = new_run_folder(docs.sparkSession, "tokens")
    write_tokens(docs, tokenizer, folder, end_id)
    return read_tokens(docs.sparkSession, folder)
