"""Byte-pair encoding and decoding of whole texts: speculate, verify, and merge only the rest.

A text's pieces are encoded once per distinct white-space chunk. For each word,
greedy longest match proposes tokens. A token sequence is the right encoding
exactly when merging any two neighbours alone gives the same two tokens back,
so verdicts on pairs are kept in a sorted table and all pairs of a batch are
looked up at once. Words with a pair that fails are merged rule by rule.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.memo import TEXTS_AT_ONCE, Memo

#: These part no words in the tokenizer, though Python's split() takes them for white space.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"\p{White_Space}+")
_ALONE = (1 << 32) - 1
#: White-space chunks whose packed ids a worker remembers in each of two generations.
PACKED_CHUNKS = 100_000
#: Symbols of a word from which on merging keeps a heap.
LONG_WORD = 64


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class PairEncoder:
    """Encoder and decoder for a ``tokenizers`` JSON file of byte-level BPE with word ends.

    The file must have the normalizer NFC, white space, lower case; a Split
    pattern whose matches are the words; and no decoder.
    """

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model = parts["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.tokens = {i: token for token, i in self.ids.items()}
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.longest = max(map(len, self.ids))
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens |= {i: token for token, i in self.special.items()}
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = _byte_letters()
        self.pairs = np.zeros(0, dtype=np.uint64)  # sorted codes of judged pairs
        self.sound = np.zeros(0, dtype=bool)
        self.known = Memo()  # decimal ids and decoded text of white-space chunks
        self.word_ids = Memo()
        self.packed = Memo(PACKED_CHUNKS)  # ids of chunks as 32-bit numbers, where no text is decoded

    def merged(self, symbols: list[str]) -> list[int]:
        """Merge by rule: the first pair of lowest rank, until none is left."""
        if len(symbols) > LONG_WORD:
            return self._merged_long(symbols)
        symbols = list(symbols)
        while len(symbols) > 1:
            ranked = [(self.ranks.get(pair, _ALONE), at) for at, pair in enumerate(zip(symbols, symbols[1:]))]
            rank, at = min(ranked)
            if rank == _ALONE:
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return [self.ids[s] for s in symbols]

    def _merged_long(self, symbols: list[str]) -> list[int]:
        """The same with a heap of pairs and links between neighbours, so that the time hardly grows faster than the word."""
        symbols, n = list(symbols), len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        pairs = [(self.ranks.get(pair, _ALONE), at, *pair) for at, pair in enumerate(zip(symbols, symbols[1:]))]
        heap = [pair for pair in pairs if pair[0] != _ALONE]
        heapq.heapify(heap)
        while heap:
            _, at, left, right = heapq.heappop(heap)
            other = after[at]
            if symbols[at] != left or other < 0 or symbols[other] != right:
                continue  # one of the two has been merged since
            symbols[at], symbols[other], after[at] = left + right, "", after[other]
            if after[at] >= 0:
                before[after[at]] = at
            for one in (before[at], at):
                two = after[one] if one >= 0 else -1
                rank = self.ranks.get((symbols[one], symbols[two]), _ALONE) if two >= 0 else _ALONE
                if rank != _ALONE:
                    heapq.heappush(heap, (rank, one, symbols[one], symbols[two]))
        return [self.ids[s] for s in symbols if s]

    def symbols(self, word: str) -> list[str]:
        """A word's starting symbols; the last carries the word end."""
        found = [self.letters[b] for b in word.encode("utf-8", "surrogatepass")]
        found[-1] += self.end
        return found

    def proposed(self, word: str) -> list[int]:
        """Greedy longest match from the left."""
        text = "".join(self.letters[b] for b in word.encode("utf-8", "surrogatepass"))
        found, at, n = [], 0, len(text)
        whole = text + self.end
        while at < n:
            token = self.ids.get(whole[at:])
            if token is not None:
                found.append(token)
                break
            for stop in range(min(n - 1, at + self.longest), at, -1):
                token = self.ids.get(text[at:stop])
                if token is not None:
                    found.append(token)
                    at = stop
                    break
            else:
                token, at = self.ids[whole[at:]], n
                found.append(token)
        return found

    def _split(self, token: int) -> list[str]:
        text = self.tokens[token]
        if text.endswith(self.end):
            text = text[: -len(self.end)]
            return [*text[:-1], text[-1] + self.end]
        return list(text)

    def _judge(self, codes: np.ndarray) -> np.ndarray:
        """Whether merging each pair of tokens alone keeps it; new pairs are judged once."""
        codes, back = np.unique(codes, return_inverse=True)
        new = codes[~np.isin(codes, self.pairs)]
        if len(new):
            verdicts = []
            for code in new.tolist():
                one, other = code >> 32, code & _ALONE
                pair = [one] if other == _ALONE else [one, other]
                verdicts.append(self.merged([s for t in pair for s in self._split(t)]) == pair)
            pairs = np.concatenate([self.pairs, new])
            order = np.argsort(pairs)
            self.pairs, self.sound = pairs[order], np.concatenate([self.sound, verdicts])[order]
        return self.sound[np.searchsorted(self.pairs, codes)][back]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word."""
        found = [self.proposed(w) for w in words]
        counts = np.array([len(f) for f in found])
        flat = np.array([t for f in found for t in f], dtype=np.uint64)
        if not len(flat):
            return found
        ends = np.cumsum(counts)
        following = np.append(flat[1:], np.uint64(_ALONE))
        following[ends - 1] = _ALONE  # the last token has no neighbour; alone, it must be reachable
        sound = self._judge(flat << np.uint64(32) | following)
        for at in np.flatnonzero(~np.logical_and.reduceat(sound, ends - counts)).tolist():
            found[at] = self.merged(self.symbols(words[at]))
        return found

    def _words_of(self, chunk: str) -> list[str | int]:
        """The words of a chunk without white space; special tokens come as their ids."""
        if self.specials and "<" in chunk:
            parts = self.specials.split(chunk)
        else:
            parts = [chunk]
        found: list[str | int] = []
        for part in parts:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                if not part.isascii():  # one letter at a time: a final sigma stays an ordinary one
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                found += self.words(part.lower())
        return found

    def learn(self, chunks: Iterable[str]) -> None:
        """Encode and decode chunks that are not known yet."""
        chunks = list(chunks)
        split = [self._words_of(c) for c in chunks]
        words = self.word_ids.unknown([[w for w in found if isinstance(w, str)] for found in split])
        ids = self.word_ids.young
        ids.update(zip(words, self.encode_words(words)))
        for chunk, found in zip(chunks, split):
            tokens = [t for w in found for t in (ids[w] if isinstance(w, str) else (w,))]
            self.known.young[chunk] = (" ".join(map(str, tokens)), self.decode(tokens))

    def packed_texts(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Each text's ids as 32-bit numbers in the machine's byte order; nothing for null."""
        chunked = [chunks(t) for t in texts]
        new = self.packed.unknown(chunked)
        split = [self._words_of(c) for c in new]
        words = list({w for found in split for w in found if isinstance(w, str)})
        ids = dict(zip(words, self.encode_words(words)))
        for chunk, found in zip(new, split):
            tokens = [t for w in found for t in (ids[w] if isinstance(w, str) else (w,))]
            self.packed.young[chunk] = np.array(tokens, dtype=np.int32).tobytes()
        for found in chunked:
            yield b"".join(map(self.packed.young.__getitem__, found))

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' texts with spaces between them, as a file without a decoder asks."""
        return " ".join([self.tokens[i] for i in ids])

    def texts(self, texts: Sequence[str | None]) -> Iterator[tuple[str, str]]:
        """Decimal ids and decoded text of each text; both are empty for null."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            chunked = [chunks(t) for t in texts[at : at + TEXTS_AT_ONCE]]
            self.learn(self.known.unknown(chunked))
            known = self.known.young.__getitem__
            for found in chunked:
                pairs = list(map(known, found))
                yield " ".join([p[0] for p in pairs]), " ".join([p[1] for p in pairs])


def chunks(text: str | None) -> list[str]:
    """A text's pieces between white space, which no word spans."""
    if not text:
        return []
    if text.isascii() and "<|" not in text:  # no special token; the tokenizer lower-cases the rest itself
        text = text.lower()
    if _SEPARATORS.search(text):
        return [c for c in _WHITE_SPACE.split(text) if c]
    return text.split()


_encoders: dict[str, PairEncoder] = {}


def _encoder(definition: str) -> PairEncoder:
    """One encoder per file and Python worker, which keeps what it learnt for later tasks."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = PairEncoder(definition)
    return _encoders[key]


def tokenizer_file(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """A tokenizer file's text for all executors; its size is that of one vocabulary."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Token ids of each whole text: doc_id, n_tokens, token_ids.

    Null texts count as empty; repeated rows are repeated; other columns are
    dropped. Texts of any length are encoded whole, ``TEXTS_AT_ONCE`` at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                doc_ids, texts = batch.slice(at, TEXTS_AT_ONCE).columns
                packed = list(encoder.packed_texts(texts.to_pylist()))
                ends = np.cumsum([0, *[len(ids) // 4 for ids in packed]])
                ids = pa.array(np.frombuffer(b"".join(packed), dtype=np.int32))
                columns = [doc_ids, pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "token_ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, n_tokens bigint, token_ids array<int>")


def encode_decode(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Encode each whole text, and decode the ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids with a space
    between) and decoded_sha256. Null texts count as empty; repeated rows are
    repeated; other columns are dropped.
    """

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer.value)
        sha = lambda s: hashlib.sha256(s.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in texts:
            rows = []
            for ids, text in encoder.texts(batch.tolist()):  # the long strings go as soon as they are digested
                rows.append([ids.count(" ") + bool(ids), sha(ids), sha(text)])
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("encoded")).select("doc_id", "encoded.*")
