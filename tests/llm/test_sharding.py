"""Shards hold equal row counts and the same mixture, without gaps or losses."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from stationflow.llm import sharding

DOCS = "doc_id long, text string, source string, shard string, queue string, row string"


@pytest.fixture(scope="module")
def docs(spark):
    # Made up for the test: one source with most rows, one with a single row, nulls, repeated rows and clashing names.
    rows = [(i, f"text {i}" if i % 50 else None, "hot" if i % 3 else f"s{i % 4}", "x", "q", "r") for i in range(1, 1000)]
    rows += [(5000, "ü" * 70_000, "once", "x", "q", "r"), (5001, "", "", "x", "q", "r"), (5002, "t", None, "x", "q", "r")]
    rows += [(None, "t", None, "x", "q", "r")] * 3 + [(7, "other text", "s3", "x", "q", "r")] * 2
    return spark.createDataFrame(rows, DOCS)


def test_shards_match_the_mixture(docs):
    rows = sharding.deal_shards(docs, 7).collect()
    assert Counter((r.doc_id, r.text, r.source, r.queue) for r in rows) == Counter((r.doc_id, r.text, r.source, r.queue) for r in docs.collect())
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r.shard].append(r.slot)
        mixture[r.source][r.shard] += 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1
    for shards in mixture.values():
        assert max(shards[s] for s in range(7)) - min(shards[s] for s in range(7)) <= 2


def test_reruns_agree_however_rows_are_dealt(docs):
    first, again = (sorted(map(str, sharding.shard_documents(d, 5).collect())) for d in (docs, docs.repartition(9, "text")))
    assert first == again
    assert first != sorted(map(str, sharding.shard_documents(docs, 5, seed=8).collect()))


def test_digests(docs):
    for r in sharding.shard_documents(docs.filter("doc_id >= 5000 or doc_id = 50")).collect():
        text = {50: "", 5000: "ü" * 70_000, 5001: "", 5002: "t"}[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "rows", None)


def test_few_rows(spark, docs):
    assert sharding.shard_documents(spark.createDataFrame([], DOCS)).count() == 0
    assert {(r.shard, r.slot) for r in sharding.shard_documents(docs.limit(3), 16).collect()} == {(0, 0), (5, 0), (10, 0)}


def test_written_shards_keep_their_order(spark, docs, tmp_path):
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert stored.count() == docs.count()
    first = spark.read.parquet(str(tmp_path / "shards" / "shard=2")).coalesce(1).collect()
    assert sorted(r.slot for r in first) == list(range(len(first)))
