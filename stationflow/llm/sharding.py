"""Deal documents into shards that all hold the same mixture of sources.

Each source's rows are shuffled by a seeded hash and numbered; a row's place in
the whole is its number divided by its source's size. In the order of these
fractions every stretch holds each source in proportion, so cutting it into
equal parts gives shards that match the mixture, row for row. All of it is
Spark SQL functions.

Neither a source nor the whole is numbered in one task. Rows are numbered within
slices of a source, then within stretches of fractions, and what comes before a
slice or stretch is added from counts, a few for each source and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of each source's shuffled rows, and stretches of the interleaved whole.
SLICES = 4096


def _before(count: str, order: str, *group: str) -> Column:
    """Sum of ``count`` over the rows before this one."""
    window = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(count).over(window), F.lit(0))


def _stretches(slices: DataFrame) -> DataFrame:
    """How many rows come before each stretch, worked out from the slices' places alone.

    Row r of n belongs to stretch (2r + 1) * SLICES div 2n, so stretch k begins
    at row (2nk + SLICES - 1) div 2 SLICES of each source.
    """
    stretch_of = lambda row: f"((2 * ({row}) + 1) * {SLICES}) div (2 * total)"
    first_row = lambda k: f"((2 * total * ({k}) + {SLICES - 1}) div {2 * SLICES})"
    touched = slices.filter("rows > 0").withColumn(
        "stretch", F.explode(F.sequence(F.expr(stretch_of("start")), F.expr(stretch_of("start + rows - 1"))))
    )
    inside = F.expr(f"least(start + rows, {first_row('stretch + 1')}) - greatest(start, {first_row('stretch')})")
    sizes = touched.groupBy("stretch").agg(F.sum(inside).alias("rows"))
    return sizes.select("stretch", _before("rows", "stretch").alias("earlier"), F.sum("rows").over(Window.partitionBy()).alias("all_rows"))


def deal_shards(docs: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's place in its shard, without gaps from 0.

    Row counts of the shards are at most one apart, and so, nearly, are each
    source's. Needs the columns doc_id and source, and keeps the others; those
    named shard or slot are replaced. Rows without a source form a source of
    their own. Repeated rows, and rows without an id, each get a slot; rows that
    share an id are told apart by their other columns, so reruns agree. An empty
    table stays empty.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept])
    # The plus keeps rows without a source apart from those whose source is an empty text.
    queue = F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    place = F.xxhash64(F.lit(seed), "doc_id")
    queued = docs.select(row.alias("row"), queue.alias("queue"), place.alias("place"), F.shiftright(place, 52).alias("slice"))

    slices = queued.groupBy("queue", "slice").agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("queue"))
    slices = slices.select("queue", "slice", "rows", _before("rows", "slice", "queue").alias("start"), total.alias("total"))
    in_slice = Window.partitionBy("queue", "slice").orderBy("place", F.xxhash64("row"))
    numbered = queued.withColumn("inside", F.row_number().over(in_slice) - 1).join(slices, ["queue", "slice"])
    numbered = numbered.withColumn("twice", (F.col("start") + F.col("inside")) * 2 + 1)

    placed = numbered.select(
        "row", "queue", "place", (F.col("twice") / F.col("total")).alias("fraction"),
        F.expr(f"(twice * {SLICES}) div (2 * total)").alias("stretch"),
    )
    in_stretch = Window.partitionBy("stretch").orderBy("fraction", "queue")
    ranked = placed.withColumn("inside", F.row_number().over(in_stretch) - 1).join(_stretches(slices), "stretch")
    ranked = ranked.withColumn("rank", F.col("earlier") + F.col("inside"))
    ranked = ranked.withColumn("shard", F.expr(f"(rank * {int(shards)}) div all_rows"))
    first = F.expr(f"(shard * all_rows + {int(shards) - 1}) div {int(shards)}")
    return ranked.select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = 16, seed: int = 7) -> None:
    """Write the documents to one folder for each shard, in files that follow its slots."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = deal_shards(docs, shards, seed).repartitionByRange(parts, "shard", "slot").sortWithinPartitions("shard", "slot")
    in_order.write.mode("errorifexists").partitionBy("shard").parquet(folder)


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """Shard and slot of each document, with its size (UTF-8 bytes and one for its end) and checksum.

    Null texts have the size 1 and the checksum of an empty text; texts of any
    length are read once and whole, and never shuffled. ``law`` names what
    holds: equal row counts.
    """
    digests = docs.select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return deal_shards(digests, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
