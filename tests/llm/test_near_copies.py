"""Near-duplicate texts and vectors, and connected components, against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from stationflow.llm.components import components
from stationflow.llm.near_dedup import PathJoin, keep_one, near_duplicates
from stationflow.llm.vector_dedup import near_duplicate_vectors

DOCS = "doc_id long, text string, n_shingles string, component string"


def _groups(ids, linked):
    """Smallest id reachable from each id."""
    found = {}
    for start in sorted(ids):
        todo = [start] if start not in found else []
        while todo:
            one = todo.pop()
            if one not in found:
                found[one] = start
                todo += [x for x in ids if x not in found and linked(one, x)]
    return found


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_copies_equal_brute_force(spark):
    draw, texts = random.Random(3), [None, "", " \n", "One", "one", "two words", "Two  words", "É x", "é x"]
    base = [f"w{draw.randrange(400)}" for _ in range(120)]
    for edits in range(90):  # a large family, some of it too far from the rest
        words = list(base)
        for _ in range(edits // 6):
            words[draw.randrange(len(words))] = f"v{draw.randrange(10_000)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"w{draw.randrange(400)}" for _ in range(draw.randrange(1, 40))) for _ in range(150)]
    rows = [(7 * i, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    sets = {i: _shingles(t, 2) for i, t, *_ in rows}
    linked = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    wanted = _groups(sets, linked)
    found = near_duplicates(docs, PathJoin(width=2)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), wanted[i], wanted[i] == i) for i in sets
    }
    parted = near_duplicates(docs, PathJoin(width=2, split=60)).collect()  # the large family takes several tasks
    assert {r.doc_id: r.component_id for r in parted} == wanted
    repeated = docs.unionByName(docs.filter("doc_id < 100")).unionByName(spark.createDataFrame([(None, "one", "x", "y")], DOCS))
    kept = keep_one(repeated, PathJoin(width=2))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id is not null").collect()) == sorted(set(wanted.values()))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = [(0, None, 1), (1, [0.0] * 8, 1), (2, [float("nan")] * 8, 1), (3, [1.0, None] * 4, 1), (4, [1.0] * 8, None), (5, [1.0] * 3, 1)]
    centres = draw.normal(size=(6, 8))
    for i in range(10, 410):
        vector = centres[i % 6] + draw.normal(size=8) * draw.choice([0.0, 0.1, 0.25, 2.0])
        rows.append((i, [float(np.float32(x)) for x in vector], i % 2))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[6:]}
    linked = lambda a, b: a in good and b in good and good[a][1] == good[b][1] and good[a][0] @ good[b][0] >= 0.98
    ids = [r[0] for r in rows]
    wanted = _groups(ids, linked)
    found = {r.vec_id: r for r in near_duplicate_vectors(vectors).collect()}
    for i in ids:
        assert (found[i].n_links, found[i].component_id) == (sum(linked(i, x) for x in ids if x != i), wanted[i]), i
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(9, i) for i in range(200, 240)] + [(5, 5), (7, None), (3, 2), (2, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 9 for i in (9, *range(200, 240))} | {2: 2, 3: 2}
    assert components(spark.createDataFrame([], "a long, b long")).agg(F.count("*")).first()[0] == 0


def test_different_texts_under_one_id_all_stay(spark):
    """Made-up texts: two under one id, one of them copied under the same and another id, and one without an id."""
    one, other = ("".join(f"{word}{i} " for i in range(40)) for word in ("alpha", "beta"))
    rows = [(1, one, "x"), (1, other, "x"), (1, one, "x"), (2, one, "y"), (None, one, "z")]
    kept = keep_one(spark.createDataFrame(rows, "doc_id long, text string, row string"))
    assert sorted((r.text, r.row == "z") for r in kept.collect()) == sorted([(one, False), (other, False), (one, True)])
