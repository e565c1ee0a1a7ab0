"""From web documents to training tokens, stage by stage.

Each stage takes (spark, docs, folder) and returns a table that is stored before
the next one starts, so a lost executor or a failed stage costs one stage. All
but the last return the columns of ``documents``; ``folder`` holds the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.llm import bpe, language, mixing, near_dedup, quality
from stationflow.llm.queries import TOKENIZER
from stationflow.session import new_run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier takes for junk."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without a main language."""
    return language.keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return near_dedup.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take the documents of each source up to its share; some come twice."""
    return mixing.take_mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs, bpe.tokenizer_file(spark, TOKENIZER))


STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_unknown_language),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
