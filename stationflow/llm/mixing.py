"""Mix sources to target weights by weighted fair queueing, in Spark SQL functions alone.

Each source is a queue of shuffled documents and may be read several times. A
reading's virtual finish time is the number of its source's words up to its
end, divided by the source's target. All readings are put in the order of their
finish times, which keeps every source at its share at any moment, and the mix is
cut where their running total meets the word budget.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of a source's shuffled queue; running sums go by slice, so that no
#: task holds a whole source.
SLICES = 1024
#: Spans that virtual time up to 1 is cut into. All hold about as many words, and
#: only the readings of the one that uses up the budget are summed one by one.
SPANS = 4096

#: Queue of the documents without a source; the others have their name after a plus.
NO_SOURCE = ""

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, repeats: float) -> DataFrame:
    """Target words of each queue: ``sizes`` (queue, source_size) with a column target.

    Queues take the weights in turn by name. They share ``budget`` times all
    words by weight; none gets more than ``repeats`` times its size, and the
    excess is shared again. So each target is the smaller of its limit and its
    weight times one common level. Filling the queues by their ratio of limit to
    weight, the level still open at each step rises until no limit is hit, then
    falls: its maximum is the common level. There is one row per source here.
    """
    turn = F.row_number().over(Window.orderBy(F.col("queue") == NO_SOURCE, "queue")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(repeats)))

    whole = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), "queue").rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(whole) * F.lit(float(budget)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = limits.withColumn("level", words_left / weight_left)
    target = F.least("most", F.max("level").over(whole) * F.col("weight"))
    return levels.select("queue", "source_size", target.alias("target"))


def _cut(readings: DataFrame, budget: DataFrame) -> DataFrame:
    """The reading (finish, queue) that uses up the word budget, and how many of its words still fit.

    ``readings`` has finish, queue and size. One row with one struct; null if the budget is never used up.
    """
    spans = readings.groupBy(F.floor(F.col("finish") * SPANS).alias("span")).agg(F.sum("size").alias("words"))
    up_to = F.sum("words").over(Window.orderBy("span").rowsBetween(Window.unboundedPreceding, 0))
    last = spans.withColumn("up_to", up_to).withColumn("budget", budget.scalar()).where("up_to >= budget")
    last = last.agg(F.min(F.struct("span", (F.col("budget") - F.col("up_to") + F.col("words")).alias("open"))))
    inside = readings.withColumn("span", F.floor(F.col("finish") * SPANS)).withColumn("last", last.scalar()).where("span = last.span")
    running = F.sum("size").over(Window.partitionBy("span").orderBy("finish", "queue").rowsBetween(Window.unboundedPreceding, 0))
    over = inside.withColumn("running", running).where("running >= last.open")
    return over.agg(F.min(F.struct("finish", "queue", (F.col("last.open") - F.col("running") + F.col("size")).alias("words"))))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, repeats: float = 2.0, seed: int = 7
) -> DataFrame:
    """What the mix takes of each document, in the order of the mix.

    Returns doc_id, size (words), source_size, target (both of its source),
    taken (words taken, repeats counted) and virtual_finish (of its first
    reading). Documents are taken whole but for the last, which fills the budget, so
    a source's taken words differ from its target by less than a document of its
    own, or by its share of what others leave. Finish times that tie go by source. Documents without
    words take none; null is a source of its own. The shuffle is a hash of the
    id and the seed, with ties broken by id, so reruns agree. Other columns are
    dropped.
    """
    place = F.xxhash64(F.lit(seed), "doc_id")
    queued = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("+"), "source"), F.lit(NO_SOURCE)).alias("queue"),
        word_count(F.col("text")).alias("size"),
        place.alias("place"),
        F.pmod(place, F.lit(SLICES)).alias("slice"),
    )
    slices = queued.groupBy("queue", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("queue").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("queue", "slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("slice_start"))
    sizes = slices.groupBy("queue").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, weights, budget, repeats)
    starts = starts.join(targets, "queue")

    inside = Window.partitionBy("queue", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = queued.withColumn("end_in_slice", F.sum("size").over(inside)).join(starts, ["queue", "slice"])

    first_end = F.col("slice_start") + F.col("end_in_slice")
    finish = [(first_end + F.col("source_size") * n) / F.nullif(F.col("target"), F.lit(0.0)) for n in range(math.ceil(repeats))]
    placed = placed.withColumn("finishes", F.array(*finish))
    readings = placed.where("size > 0").select("queue", "size", F.explode("finishes").alias("finish"))
    words = targets.agg(F.floor(F.sum("target") + 1e-6))
    placed = placed.withColumn("cut", _cut(readings, words).scalar())

    cut = F.struct("cut.finish", "cut.queue")
    taken = F.lit(0).cast("bigint")
    for n in range(len(finish)):
        this = F.struct(F.col("finishes")[n].alias("finish"), "queue")
        taken = taken + F.when(F.col("cut").isNull() | (this < cut), F.col("size")).when(this == cut, F.col("cut.words")).otherwise(0)
    mixed = placed.select(
        "doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, taken).otherwise(0).alias("taken"),
        F.col("finishes")[0].alias("virtual_finish"),
    )
    return mixed.orderBy(F.col("virtual_finish").asc_nulls_last(), "doc_id")


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents themselves, in the order of the mix, with the columns of ``docs``.

    A document comes once for each reading that the mix begins, always whole, so
    the mix exceeds its budget by less than one document. Rows without an id
    share one place in their queue. Documents without words don't come.
    """
    mixed = mix_sources(docs, **settings).filter("taken > 0")
    again = F.col("source_size") / F.col("target")
    readings = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    finishes = F.transform(readings, lambda n: F.col("virtual_finish") + n * again)
    chosen = mixed.select("doc_id", finishes.alias("finishes")).groupBy("doc_id").agg(F.max("finishes").alias("finishes"))
    whole = F.struct(*[F.col(f"d.`{name}`") for name in docs.columns]).alias("document")
    joined = docs.alias("d").join(chosen.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
    return joined.select(whole, F.explode("c.finishes").alias("finish")).orderBy("finish", "document.doc_id").select("document.*")
