"""Ranges of ascending document ids, so that ordered work needs no single task.

The cut points are found from the id column alone, and each range then holds
about the same number of rows. They are exact up to 2^53 and rounded beyond, so
a range need not start with an id that occurs; ``occurring_first_ids`` finds those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges for each shuffle partition; several even out the hash of their numbers.
RANGES_PER_PARTITION = 4


def first_ids(docs: DataFrame) -> list[int]:
    """The lower bound of each range, ascending; empty for a table without ids."""
    parts = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    row = docs.agg(
        F.min("doc_id").alias("lowest"),
        F.percentile_approx("doc_id", shares, 20 * parts).alias("cuts"),
    ).first()
    if row.lowest is None:
        return []
    return sorted({row.lowest, *row.cuts})


def occurring_first_ids(docs: DataFrame) -> list[int]:
    """The smallest id that occurs in each range, ascending; ranges without rows are left out."""
    firsts = first_ids(docs)
    if not firsts:
        return []
    ranges = docs.filter("doc_id is not null").groupBy(range_of(firsts, F.col("doc_id")).alias("range"))
    return sorted(row.lowest for row in ranges.agg(F.min("doc_id").alias("lowest")).collect())


def range_of(firsts: list[int], doc_id: Column) -> Column:
    """Number of the range an id belongs to, from 0."""
    cuts = F.array(*[F.lit(x).cast("bigint") for x in firsts])
    return F.size(F.filter(cuts, lambda x: x <= doc_id)) - 1
