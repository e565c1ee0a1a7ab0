"""Training rows for the classifiers: a bounded sample that reruns repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the decimal id, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def held_out(doc_id: Column, folds: int, fold_no: int) -> Column:
    """Whether a row is kept from training; rows without an id are not."""
    return F.coalesce(fold(doc_id, folds) == fold_no, F.lit(False))


def sample_ids(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the ids in ``rows``, spread by a hash of the id.

    Only ids are read and compared, so the texts of the other rows never move.
    """
    return (
        rows.filter(F.col("doc_id").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )


def texts_of(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """The sampled rows with their texts. The sample is bounded by its parameter."""
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
