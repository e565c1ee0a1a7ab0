"""Phrase mining against a count of everything at once."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from stationflow.llm import phrases

DOCS = "doc_id long, lang string, text string, score double, words string"


def every_phrase(rows, least, most, covered=80):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        runs = ((p[i:j], a) for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p))
        inner = {run for run, a in runs if 100 * a >= covered * frequent[run]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inner:
                score, k = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


def test_phrases_equal_a_full_count(spark):
    # Made up for the test: few words, so that phrases repeat, overlap and tie.
    draw = random.Random(3)
    words = ["a", "B", "b", "cc", "É", "été", "x\x1cy", "漢字", "-", "a"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "!"]) for _ in range(draw.randrange(60))) for _ in range(300)]
    texts += [None, "", " \t", "...", "a a a a a a a a", "long " * 30_000, "z" * 100_000]
    rows = [(i if i % 9 else None, draw.choice(["en", "de", "", None]), text, 0.5, "w") for i, text in enumerate(texts)]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    expected = every_phrase([(r[1], r[2]) for r in rows], 12, 40)
    assert len(expected) > 80
    found = phrases.mine_phrases(docs, least=12, most=40, shards=3)
    assert sorted(map(tuple, found.collect())) == expected


def test_phrases_that_share_cells_are_not_lost(spark):
    # Made up for the test: every phrase occurs just often enough, and few cells make many count as frequent too early.
    texts = [f"a{i} b{i} c{i} d{i}" for i in range(300)] * 6
    random.Random(5).shuffle(texts)
    docs = spark.createDataFrame([(i, "en", text, 0.5, "w") for i, text in enumerate(texts)], DOCS).repartition(3)
    found = phrases.count_phrases(docs, least=6, shards=3, size=1 << 12).where("words > 0")
    assert found.agg({"count": "min"}).first()[0] == 6
    assert found.count() == 300 * 10


def test_counts_do_not_depend_on_how_words_come_together(monkeypatch):
    texts = ["a b c a b. c a b", "b c " * 50, "", "a" * 300 + " b c"] * 3
    cells = np.zeros(phrases.CELLS, np.uint8)  # as if every phrase were frequent from the first scan on

    def totals():
        counter, found = phrases.Counter(cells, 0), Counter()
        for batch in [b for text in texts for b in counter.add("en", text.encode())] + [*counter.close()]:
            for row in batch.to_pylist():
                found[row["phrase"]] += row["count"]
        return found

    whole = totals()
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 5)
    monkeypatch.setattr(phrases, "BYTES_AT_ONCE", 7)
    assert totals() == whole
    assert (whole["b c b c"], whole["b c a"], whole[""]) == (3 * 49, 3, 3 * 111)


def test_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], DOCS)).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([(1, None, None, 0.0, "")], DOCS), least=1).count() == 0


def test_counts_beyond_64_bits(spark):
    """Scores are exact where the product of count and factor passes 64 bits."""
    a = 9_000_000_000_000_000_000
    frame = spark.createDataFrame([(a,)], "a long").withColumn("times", phrases._wide(phrases.F.col("a")) * 2_000_000)
    assert frame.selectExpr("times div cast(a as decimal(20,0))").first()[0] == 2_000_000


def test_marks_find_their_cells_in_the_widest_table(spark):
    """Frequent codes of all 64 bits are found again by the counter, through their shorter marks."""
    codes = np.random.default_rng(3).integers(0, 1 << 63, 200, dtype=np.uint64) * np.uint64(2)
    marks = [(int(code) & ((1 << phrases.MARK_BITS) - 1), 30) for code in codes]
    cells = np.full(1 << 25, phrases.NEVER, np.uint8)
    cells[phrases.reached_cells(spark.createDataFrame(marks, "mark long, count long"), 30, len(cells))] = 1
    assert (phrases.Counter(cells, 1, 2)._reached(codes) == 1).all()
