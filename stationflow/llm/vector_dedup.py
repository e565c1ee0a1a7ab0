"""Near-duplicate vectors: spherical k-means cells, blocked cosine products, one representative per group.

Links hold within a label. A vector belongs to the cell of its nearest centre.
A link can cross into another cell only where the two centres are nearly as near
as each other: by no more than the length of the step between linked vectors
times the distance of the centres. Vectors visit the cells, of a lower number
than their own, for which that holds. So each link is found, once, and
most pairs of different cells are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.components import components
from stationflow.session import cut_lineage

#: Rows of a cell that are compared as one block.
BLOCK = 2_048
#: Distinct vectors that a cell should have on average, and the most cells.
CELL_ROWS = 1_024
MOST_CELLS = 1_024


def unit_rows(vectors: list) -> np.ndarray:
    """Vectors as rows of length 1, in double precision. Halving exponents first avoids overflow."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Centres of length 1 that rows of length 1 gather around by cosine."""
    draw = np.random.default_rng(seed)
    centres = rows[draw.choice(len(rows), min(cells, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    return centres


def _distinct(vectors: DataFrame) -> DataFrame:
    """Usable vectors once per label and width: first_id, and copies with that vector."""
    usable = vectors.filter(
        F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
        & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        & F.exists("embedding", lambda x: x != 0)
    )
    return usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))


def _learn_centres(distinct: DataFrame, sample: int) -> dict[int, np.ndarray]:
    """Centres for each width of vectors, from at most ``sample`` of them."""
    labels, rows = distinct.agg(F.countDistinct("label"), F.count("*")).first()
    cells = min(MOST_CELLS, max(1, round(rows / max(labels, 1) / CELL_ROWS)))
    chosen = distinct.orderBy(F.xxhash64("first_id"), "first_id").limit(sample).select("embedding").toPandas()["embedding"]
    widths = chosen.map(len)
    return {int(w): spherical_kmeans(unit_rows(chosen[widths == w].tolist()), cells) for w in widths.unique()}


def _place(distinct: DataFrame, centres: dict[int, np.ndarray], cosine: float) -> DataFrame:
    """Rows of each cell: its own vectors, and visitors from cells of higher number."""
    step = np.sqrt(2 - 2 * cosine)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["embedding"].map(len)):
                middle = centres.get(width, np.eye(1, width))
                near = unit_rows(part["embedding"].tolist()) @ middle.T
                own = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * middle @ middle.T, 0))
                visits = near[np.arange(len(own)), own][:, None] - near <= step * apart[own] + 1e-9
                visits &= np.arange(len(middle)) <= own[:, None]
                row, cell = np.nonzero(visits)
                found = part.iloc[row].reset_index(drop=True)
                yield found.assign(width=width, cell=cell, visitor=cell != own[row])

    schema = "label int, embedding array<float>, first_id bigint, copies bigint, width int, cell int, visitor boolean"
    return distinct.mapInPandas(place, schema)


def _blocks(placed: DataFrame) -> DataFrame:
    """Give each row the pairs of blocks (one, other) in which it is compared.

    A cell's own rows are dealt over blocks by a hash, and so are its visitors.
    Own blocks meet each other, and each block of visitors.
    """
    cell = ["label", "width", "cell"]
    rows = F.count_if(~F.col("visitor")), F.count_if("visitor")
    sizes = placed.groupBy(*cell).agg(*[F.ceil(n / BLOCK).cast("int").alias(c) for n, c in zip(rows, ("own_blocks", "visitor_blocks"))])
    blocks = F.when(F.col("visitor"), F.col("visitor_blocks")).otherwise(F.col("own_blocks"))
    dealt = placed.join(sizes.filter("own_blocks > 0"), cell).withColumn("block", F.pmod(F.xxhash64("first_id"), blocks).cast("int"))
    upto = lambda n: F.filter(F.sequence(F.lit(0), n), lambda x: x < n)
    pair = lambda one, other: F.struct(one.cast("int").alias("one"), other.cast("int").alias("other"))
    own = F.concat(
        F.transform(upto(F.col("own_blocks")), lambda x: pair(F.least(x, "block"), F.greatest(x, "block"))),
        F.transform(upto(F.col("visitor_blocks")), lambda x: pair(F.col("block"), -x - 1)),
    )
    visiting = F.transform(upto(F.col("own_blocks")), lambda x: pair(x, -F.col("block") - 1))
    return dealt.withColumn("pair", F.explode(F.when(F.col("visitor"), visiting).otherwise(own))).select(*cell, "pair.*", "block", "visitor", "first_id", "copies", "embedding")


def _compare(cosine: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links between the two blocks of a group: counts for each vector, and one way to connect them."""
        group = group.sort_values("first_id")
        one, other = group["one"].iloc[0], group["other"].iloc[0]
        rows, ids, copies = unit_rows(group["embedding"].tolist()), group["first_id"].to_numpy(), group["copies"].to_numpy()
        if one == other:
            left = right = np.arange(len(group))
        else:
            first = (~group["visitor"] & (group["block"] == one)).to_numpy()
            left, right = np.flatnonzero(first), np.flatnonzero(~first)
        links = rows[left] @ rows[right].T >= cosine
        if one == other:
            np.fill_diagonal(links, False)
        counts = np.zeros(len(group), dtype=np.int64)
        counts[left] += links @ copies[right]
        if one != other:
            counts[right] += links.T @ copies[left]
        root = np.arange(len(group))
        while links.any():  # smallest row reachable, a step at a time
            lowest = root.copy()
            lowest[left] = np.minimum(root[left], np.where(links, root[right], len(root)).min(axis=1))
            lowest[right] = np.minimum(lowest[right], np.where(links, lowest[left][:, None], len(root)).min(axis=0))
            if (lowest == root).all():
                break
            root = lowest
        return pd.DataFrame({"first_id": ids, "links": counts, "root": ids[root]})[counts > 0]

    return compare


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, sample: int = 20_000) -> DataFrame:
    """Links and group of each vector: vec_id, n_links, component_id, kept.

    Vectors are linked if their labels are equal and their cosine, in double
    precision, reaches ``cosine``. n_links counts the vectors linked directly,
    component_id is the smallest vec_id reachable, and that vector is kept.
    Vectors that are null, zero, or hold null or non-finite parts, or whose label is null,
    are linked with nothing; nor are vectors of different widths. Repeated rows
    count as copies of each other. Other columns are dropped.
    """
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<float>"))
    distinct = cut_lineage(_distinct(vectors))
    placed = _blocks(_place(distinct, _learn_centres(distinct, sample), cosine))
    found = placed.groupBy("label", "width", "cell", "one", "other").applyInPandas(_compare(cosine), "first_id bigint, links bigint, root bigint")
    found = cut_lineage(found)
    groups = components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    classes = distinct.join(links, "first_id", "left").join(groups, F.col("first_id") == F.col("node"), "left")
    classes = classes.select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component")
    )
    joined = vectors.join(classes, ["label", "embedding"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))
    )
