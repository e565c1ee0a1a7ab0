"""Near-duplicate documents by chosen-path set similarity join.

A document is its set of word shingles. Each set keeps a short row of minwise
tokens. In each of several independent trees, a node picks a few places of that
row by a hash of its path, and a document follows the branch of its own token at
each. Similar sets agree at most places, so they stay together; others part.
A branch depends on the path alone, so documents find their nodes without
meeting. Only nodes with company matter: small ones are compared exhaustively.
In larger ones a leader takes the documents that are like it, and the others
branch on. Nodes that fit one task do so there, larger ones in steps of their own.

That gives candidate families. Each family's full shingle sets are then compared
exactly, and only links that pass count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.components import components
from stationflow.llm.shingles import mix, shingle_set
from stationflow.session import cut_lineage

#: Minwise tokens in a row; 16 bits of each are kept.
PLACES = 128
#: Candidate links that a task holds before it contracts them.
LINKS_HELD = 1_000_000
#: Tasks over which the nodes with the same smallest id are spread.
LANES = 4
#: Leaders that a large node tries before it branches on.
LEADERS = 8
_ROW = "doc_id bigint, n_shingles bigint, high bigint, low bigint, tokens binary"


@dataclass(frozen=True)
class PathJoin:
    """Settings of the join.

    With similarity s, a node picks PLACES / s places on average times 1 / PLACES, so a
    pair that similar is expected to stay together once at every depth. ``trees``
    brings the recall at exactly that similarity above 0.999.
    """

    width: int = 5
    percent: int = 80
    trees: int = 20
    depth: int = 3
    small: int = 24
    most_depth: int = 12
    #: Rows of a node or family that one task compares. Larger nodes branch on first; larger
    #: families are split around a shared pivot.
    split: int = 8_000

    def picked(self, paths: np.ndarray, place: int) -> np.ndarray:
        """Whether the nodes branch on a place of the row."""
        draw = mix(paths + mix(np.array([place + 1], dtype=np.uint64))) >> np.uint64(11)
        return draw < np.uint64(int((1 << 53) * 100 / self.percent / PLACES))

    def branch(self, paths: np.ndarray, rows: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next nodes (path, row) from nodes with a document's row each."""
        found = [(paths[:0], rows[:0])]
        for place in range(PLACES):
            at = np.flatnonzero(self.picked(paths, place))
            if len(at):
                step = tokens[rows[at], place].astype(np.uint64) | np.uint64(place + 1) << np.uint64(16)
                found.append((mix(paths[at] ^ mix(step)), rows[at]))
        return tuple(np.concatenate(x) for x in zip(*found))


def minwise_tokens(hashes: np.ndarray) -> np.ndarray:
    """A set's row of minwise tokens: its smallest hash in each bin, empty bins filled from others."""
    empty = np.uint64(np.iinfo(np.uint64).max)
    least = np.full(PLACES, empty)
    np.minimum.at(least, hashes >> np.uint64(57), hashes)
    filled = least != empty
    todo, attempt = np.flatnonzero(~filled), 0
    while len(todo):
        attempt += 1
        other = mix(todo.astype(np.uint64) * np.uint64(65_537) + np.uint64(attempt << 32)) >> np.uint64(57)
        found = filled[other]
        least[todo[found]] = least[other[found]]
        todo = todo[~found]
    return (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Size, digest and minwise tokens of each text's shingle set, by doc_id."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            sizes, highs, lows, tokens = [], [], [], []
            for text in texts:
                found = shingle_set(text.as_py(), width)
                sizes.append(len(found))
                sums = [int(mix(found ^ np.uint64(salt)).sum()) for salt in (1, 2)]
                highs.append(sums[0] - (1 << 63))
                lows.append(sums[1] - (1 << 63))
                tokens.append(minwise_tokens(found).tobytes() if len(found) else None)
            columns = [ids, pa.array(sizes, pa.int64()), pa.array(highs, pa.int64()), pa.array(lows, pa.int64()), pa.array(tokens, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "high", "low", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(sketch, _ROW)


def _tokens_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, PLACES)


def _nodes(sets: DataFrame, join: PathJoin) -> DataFrame:
    """(path, doc_id): the nodes each set reaches at the first depth, in all trees."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                part = batch.slice(at, 2_000)
                ids, tokens = part.column(0).to_numpy(), _tokens_of(part.column(1))
                rows = np.tile(np.arange(len(ids)), join.trees)
                paths = np.repeat(mix(np.arange(1, join.trees + 1, dtype=np.uint64)), len(ids))
                for _ in range(join.depth):
                    paths, rows = join.branch(paths, rows, tokens)
                yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), pa.array(ids[rows])], names=["path", "doc_id"])

    return sets.select("doc_id", "tokens").mapInArrow(walk, "path bigint, doc_id bigint")


def _split_groups(rows: DataFrame, group: str, most: int) -> DataFrame:
    """Add ``part``: groups of over ``most`` rows are split by a hash of the id.

    The smallest id of a group goes to all its parts, so that they stay linked.
    Groups of one row are dropped.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("rows_in"), F.min("doc_id").alias("pivot")).filter("rows_in > 1")
    parts = F.ceil(F.col("rows_in") / F.lit(most)).cast("int")
    own = F.pmod(F.xxhash64(group, "doc_id"), parts).cast("int")
    everywhere = F.sequence(F.lit(0), parts - 1)
    placed = rows.join(sizes, group).withColumn("part", F.when(F.col("doc_id") == F.col("pivot"), everywhere).otherwise(F.array(own)))
    return placed.select(group, F.explode("part").alias("part"), "doc_id")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups from rows sorted by their first two columns, many at a time."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = [batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1)]
        changed = np.flatnonzero((keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])) + 1
        if kept and (kept[-1].column(0)[-1], kept[-1].column(1)[-1]) != (batch.column(0)[0], batch.column(1)[0]):
            yield pa.Table.from_batches(kept)
            kept = []
        if len(changed):
            yield pa.Table.from_batches([*kept, batch.slice(0, int(changed[-1]))])
            kept = [batch.slice(int(changed[-1]))]
        else:
            kept.append(batch)
    if kept:
        yield pa.Table.from_batches(kept)


def _contract(links: np.ndarray) -> np.ndarray:
    """Links that connect the same ids with one link each: to the smallest id reachable."""
    nodes, places = np.unique(links, return_inverse=True)
    one, other = places.reshape(links.shape)
    root = np.arange(len(nodes))
    while (root[one] != root[other]).any():
        lowest = np.minimum(root[one], root[other])
        np.minimum.at(root, root[one], lowest)
        np.minimum.at(root, root[other], lowest)
        while (root[root] != root).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])


def _likely(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, percent: int, slack: float) -> np.ndarray:
    """Whether rows of tokens agree as two sets of the wanted similarity would, within ``slack`` deviations."""
    share = percent / 100
    deviation = np.sqrt(share * (1 - share) / np.minimum(sizes, PLACES))
    return (one == other).mean(axis=1) >= share - slack * deviation


def _compare_nodes(paths: np.ndarray, ids: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, join: PathJoin) -> Iterator[np.ndarray]:
    """Candidate links within nodes; rows come sorted by path.

    In a large node, a few leaders first take the documents that are like them.
    What remains is compared if it is small, and branches on otherwise.
    """
    rows, depth = np.arange(len(ids)), join.depth
    while len(paths):
        yield from _compare_all(paths, rows, ids, tokens, sizes, join)
        left: list[np.ndarray] = []
        leaders = LEADERS if depth < join.most_depth else len(ids)
        for start, stop in _runs(paths):
            if stop - start > join.small:
                at = np.arange(start, stop)
                for _ in range(leaders):
                    taken, near = _follow_leader(rows[at], tokens, sizes, join)
                    yield np.stack([np.full(len(near), ids[rows[at[0]]]), ids[near]])
                    at = at[~taken]
                    if not len(at):
                        break
                left.append(at)
        at = np.concatenate(left) if left else np.arange(0)
        paths, rows = paths[at], rows[at]
        yield from _compare_all(paths, rows, ids, tokens, sizes, join)
        at = np.flatnonzero(_companies(paths) > join.small)
        depth += 1
        paths, rows = join.branch(paths[at], rows[at], tokens)
        order = np.argsort(paths, kind="stable")
        paths, rows = paths[order], rows[order]


def _companies(paths: np.ndarray) -> np.ndarray:
    """Number of rows in each row's node."""
    starts = np.array([start for start, _ in _runs(paths)], dtype=np.int64)
    counts = np.diff(np.append(starts, len(paths))) if len(paths) else starts
    return np.repeat(counts, counts)


def _compare_all(paths: np.ndarray, rows: np.ndarray, ids: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, join: PathJoin) -> Iterator[np.ndarray]:
    """Compare small nodes exhaustively: all at once, first neighbours, then those two apart, and so on."""
    many = _companies(paths)
    here = np.flatnonzero((many > 1) & (many <= join.small))
    for shift in range(1, min(join.small, len(here))):
        one, other = here[:-shift], here[shift:]
        same = paths[one] == paths[other]
        if not same.any():
            break
        one, other = rows[one[same]], rows[other[same]]
        likely = _likely(tokens[one], tokens[other], np.minimum(sizes[one], sizes[other]), join.percent, 4)
        if likely.any():
            yield np.stack([ids[one[likely]], ids[other[likely]]])


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the runs of equal keys."""
    if len(keys):
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        yield from zip(starts, np.append(starts[1:], len(keys)))


def _near_leader(tokens: np.ndarray, leader: np.ndarray, sizes: np.ndarray, join: PathJoin) -> tuple[np.ndarray, np.ndarray]:
    """Which documents a leader takes, and which are to be linked with it.

    It takes those that are as similar to it as links are. A document linked with
    one of them may be twice as far from the leader, as distances add up, so all
    within that distance are candidates.
    """
    agree = (tokens == leader).mean(axis=1)
    near = 2 * join.percent / 100 - 1
    linked = agree >= near - 4 * np.sqrt(near * (1 - near) / np.minimum(sizes, PLACES))
    return agree >= join.percent / 100, linked


def _follow_leader(rows: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, join: PathJoin) -> tuple[np.ndarray, np.ndarray]:
    """The first document leads. Which rows it takes, itself included, and the rows to be linked with it."""
    taken, linked = _near_leader(tokens[rows], tokens[rows[0]], sizes[rows], join)
    taken[0], linked[0] = True, False
    return taken, rows[linked]


def _node_sizes(nodes: DataFrame) -> DataFrame:
    """Nodes with company: path, rows_in and the smallest id, which leads."""
    sizes = nodes.groupBy("path").agg(F.count("*").alias("rows_in"), F.min("doc_id").alias("leader"))
    return cut_lineage(sizes.filter("rows_in > 1"))


def _branch_on(large: DataFrame, join: PathJoin) -> DataFrame:
    """One step of nodes too large for a task, whose rows may lie in any task.

    ``large`` holds path, doc_id, n_shingles, tokens, leader and leader_tokens.
    Gives candidate links (leader, doc_id) without a path, and the next nodes
    (path, doc_id) of the documents that their leader didn't take.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            path, ids, sizes, leaders = (batch.column(k).to_numpy() for k in range(4))
            tokens = _tokens_of(batch.column(4))
            taken, near = _near_leader(tokens, _tokens_of(batch.column(5)), sizes, join)
            near &= ids != leaders
            left = np.flatnonzero(~taken & (ids != leaders))
            paths, rows = join.branch(path.view(np.uint64)[left], left, tokens)
            columns = [
                pa.array(np.concatenate([np.zeros(near.sum(), np.int64), paths.view(np.int64)]), mask=np.arange(near.sum() + len(paths)) < near.sum()),
                pa.array(np.concatenate([ids[near], ids[rows]])),
                pa.array(np.concatenate([leaders[near], leaders[rows]])),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["path", "doc_id", "leader"])

    columns = large.select("path", "doc_id", "n_shingles", "leader", "tokens", "leader_tokens")
    return columns.mapInArrow(step, "path bigint, doc_id bigint, leader bigint")


def candidate_links(sets: DataFrame, join: PathJoin) -> DataFrame:
    """Links (a, b) between sets that may be similar, from the nodes of all trees.

    Nodes of up to ``join.split`` rows are finished in one task each. Larger
    ones take one step at a time over all tasks, until their parts fit.
    """
    nodes = _nodes(sets, join)
    sizes = _node_sizes(nodes)
    links = _links_in_nodes(sets, nodes.join(sizes.filter(F.col("rows_in") <= join.split), "path"), join)
    while not (large := sizes.filter(F.col("rows_in") > join.split)).isEmpty():
        leaders = large.join(sets.select(F.col("doc_id").alias("leader"), F.col("tokens").alias("leader_tokens")), "leader")
        stepped = cut_lineage(_branch_on(nodes.join(leaders, "path").join(sets, "doc_id"), join))
        links = links.unionByName(stepped.filter("path is null").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")))
        nodes = stepped.filter("path is not null").select("path", "doc_id")
        sizes = _node_sizes(nodes)
        links = links.unionByName(_links_in_nodes(sets, nodes.join(sizes.filter(F.col("rows_in") <= join.split), "path"), join))
    return links


def _links_in_nodes(sets: DataFrame, nodes: DataFrame, join: PathJoin) -> DataFrame:
    """Candidate links (a, b) within nodes (path, leader, doc_id) that each fit one task.

    A family of near copies meets again in most trees, mostly under the same leader.
    Such nodes go to few tasks, where their links are contracted to one a document.
    A document leads a bounded number of nodes of bounded size, so tasks stay small.
    """
    told = nodes.join(sets.select("doc_id", "n_shingles", "tokens"), "doc_id").select("path", "leader", "doc_id", "n_shingles", "tokens")
    told = told.repartition("leader", F.pmod("path", F.lit(LANES))).sortWithinPartitions("path", "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, size = [], 0
        for table in _groups(batches):
            path, _, ids, sizes = (table.column(k).to_numpy() for k in range(4))
            tokens = _tokens_of(table.column(4))
            for found in _compare_nodes(path.view(np.uint64), ids, tokens, sizes, join):
                links.append(found)
                size += found.shape[1]
                if size > LINKS_HELD:
                    links = [_contract(np.concatenate(links, axis=1))]
                    size = links[0].shape[1]
        if links:
            a, b = _contract(np.concatenate(links, axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return told.mapInArrow(compare, "a bigint, b bigint")


class _Sets:
    """Full shingle sets of one family, and which of them are linked already."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        self.parent = np.arange(len(sets))
        self.tokens = np.concatenate(sets)
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(self.tokens, kind="stable")
        self.tokens, self.owners = self.tokens[order], self.owners[order]

    def root(self, at: int) -> int:
        while self.parent[at] != at:
            self.parent[at] = at = self.parent[self.parent[at]]
        return at

    def link(self) -> np.ndarray:
        """Compare every set with all sets not linked to it yet; the root of each."""
        for one in range(len(self.sets)):
            first = np.searchsorted(self.tokens, self.sets[one], side="left")
            last = np.searchsorted(self.tokens, self.sets[one], side="right")
            counts = last - first
            at = np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
            both = np.bincount(self.owners[at], minlength=len(self.sets))
            linked = 100 * both >= self.percent * (self.sizes + self.sizes[one] - both)
            for other in np.flatnonzero(linked & (self.parent != self.parent[one])):
                low, high = sorted((self.root(one), self.root(int(other))))
                self.parent[high] = low
            if linked.all():
                break  # one set links them all
        return np.array([self.root(k) for k in range(len(self.sets))])


def _compare_families(docs: DataFrame, placed: DataFrame, join: PathJoin) -> DataFrame:
    """Links (a, b) that hold on full shingle sets and connect all that are linked in a part of a family."""
    texts = docs.select("doc_id", "text").join(placed, "doc_id").select("family", "part", "doc_id", "text")
    texts = texts.repartition("family", "part").sortWithinPartitions("family", "part", "doc_id")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            family, part, ids = (table.column(k).to_numpy() for k in range(3))
            for start, stop in _runs(mix(family.view(np.uint64)) + part.astype(np.uint64)):
                sets = [shingle_set(t.as_py(), join.width) for t in table.column(3)[start:stop]]
                roots = ids[start:stop][_Sets(sets, join.percent).link()]
                yield pa.RecordBatch.from_arrays([pa.array(ids[start:stop]), pa.array(roots)], names=["a", "b"])

    return texts.mapInArrow(confirm, "a bigint, b bigint").filter("a != b")


def _meet_the_rest(large: DataFrame, classes: DataFrame, most: int) -> DataFrame:
    """Parts of families in which each document outside the main class meets the whole family.

    ``large`` holds family, rows_in and doc_id; ``classes`` what is linked
    already. The family and the documents outside its largest class are cut
    into blocks, and each pair of blocks is a part of about ``most`` rows.
    """
    told = large.join(classes, large.doc_id == classes.node, "left")
    told = told.select("family", "doc_id", "rows_in", F.coalesce("component", "doc_id").alias("class"))
    counts = told.groupBy("family", "class").agg(F.count("*").alias("rows_of"))
    main = counts.groupBy("family").agg(F.max(F.struct("rows_of", "class")).alias("main"))
    told = told.join(main, "family").filter("rows_in > main.rows_of")
    blocks = lambda rows: F.ceil(2 * rows / F.lit(most)).cast("int")
    every, outside = blocks(F.col("rows_in")), blocks(F.col("rows_in") - F.col("main.rows_of"))
    own = F.pmod(F.xxhash64("family", "doc_id"), every).cast("int")
    own_outside = F.pmod(F.xxhash64("doc_id", "family"), outside).cast("int")
    with_outside = F.transform(F.sequence(F.lit(0), outside - 1), lambda block: block * every + own)
    with_all = F.transform(F.sequence(F.lit(0), every - 1), lambda block: own_outside * every + block)
    parts = F.when(F.col("class") == F.col("main.class"), with_outside).otherwise(F.array_union(with_outside, with_all))
    return told.select("family", F.explode(parts).alias("part"), "doc_id")


def confirmed_links(docs: DataFrame, families: DataFrame, join: PathJoin) -> DataFrame:
    """Links (a, b) that hold on full shingle sets and connect all that are linked in a family.

    A family too large for one task is first compared in parts around its pivot,
    which usually links it whole. What is still apart then meets all the rest.
    """
    members = families.select(F.col("component").alias("family"), F.col("node").alias("doc_id"))
    found = _compare_families(docs, _split_groups(members, "family", join.split), join)
    sizes = members.groupBy("family").agg(F.count("*").alias("rows_in")).filter(F.col("rows_in") > join.split)
    if sizes.isEmpty():
        return found
    found = cut_lineage(found)
    rest = _meet_the_rest(members.join(sizes, "family"), components(found), join.split)
    return found.unionByName(_compare_families(docs, rest, join))


def near_duplicates(docs: DataFrame, join: PathJoin = PathJoin()) -> DataFrame:
    """The group of each document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their shingle sets' similarity reaches the percentage;
    component_id is the smallest doc_id reachable, and that document is kept.
    A-Z are lower-cased. A text with fewer words than a shingle is one shingle;
    null texts and those without words are linked with nothing. Rows that share
    an id count as one document and are returned as often as they come; rows
    without an id stand alone. Other columns are dropped.
    """
    sketched = cut_lineage(sketches(docs, join.width))
    filled = sketched.filter("n_shingles > 0 and doc_id is not null")
    same = filled.groupBy("n_shingles", "high", "low").agg(F.min("doc_id").alias("first_id"))
    sets = cut_lineage(filled.join(same.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    families = components(candidate_links(sets, join))
    groups = components(confirmed_links(docs, families, join))
    classes = same.join(groups, same.first_id == groups.node, "left")
    classes = classes.select("n_shingles", "high", "low", F.coalesce("component", "first_id").alias("component"))
    joined = sketched.join(classes, ["n_shingles", "high", "low"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def keep_one(docs: DataFrame, join: PathJoin = PathJoin()) -> DataFrame:
    """The documents without their near copies: of each group, the one of smallest id stays.

    Keeps all columns. Rows without an id stay. Where ids repeat, rows are told
    apart by their place in the order of ids instead: copies leave one row, and different texts under
    one id all stay.
    """
    ids = docs.filter("doc_id is not null").groupBy("doc_id").count()
    if not ids.filter("count > 1").isEmpty():
        known = docs.filter("doc_id is not null").dropDuplicates(["doc_id", "text"])
        docs = known.unionByName(docs.filter("doc_id is null"))
        row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
        place = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
        return keep_one(cut_lineage(docs.orderBy("doc_id").select(place.alias("doc_id"), "text", row)), join).select("row.*")
    gone = cut_lineage(near_duplicates(docs, join)).filter("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])
