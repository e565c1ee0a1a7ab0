"""The operators applied to whole tables: one function of (spark, tables folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.llm import (
    bpe, fingerprint, language, mixing, near_dedup, phrases, quality, sharding, token_store, toxicity, url_filter, vector_dedup,
)

#: Address rules of the crawl; the longest that fits decides.
RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)

#: Vocabulary of the training data, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of each crawled page."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), url_filter.UrlJudge(RULES))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of each document."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, held against an edited version and the next document."""
    return fingerprint.compare_fingerprints(_table(spark, folder, "documents"))


def encode_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return bpe.encode_decode(_table(spark, folder, "documents"), bpe.tokenizer_file(spark, TOKENIZER))


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids in a directly addressable store."""
    return token_store.store_tokens(_table(spark, folder, "documents"), bpe.tokenizer_file(spark, TOKENIZER))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from the labelled ones outside the held-out fold."""
    return language.identify_languages(_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learnt from trusted good ones and unlabelled text."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from judged ones outside the held-out fold."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of each document, by pairs of words."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), near_dedup.PathJoin(width=2))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of each embedding."""
    return vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document in one of 16 shards with the same mixture of sources."""
    return sharding.shard_documents(_table(spark, folder, "documents"))
