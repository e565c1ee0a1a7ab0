"""Operators on texts and addresses, against hand-worked results, brute force or the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationflow.llm import bpe, fingerprint, language, mixing, quality, token_store, toxicity
from stationflow.llm.url_filter import Rule, UrlJudge, judge_urls

DOCS = "doc_id long, text string, lang string, source string, score double, path string"
# Made up for the tests: empty, null, very long, repeated and odd texts; two columns clash with names used inside.
TEXTS = [
    None, "", "  \t", "one", "a b c d e f g", "a b c d e f g", "Don't STOP, it's 12½ <|endoftext|>x", "ΑΣ Σ x́ İ. ﬁ",
    "漢字 😀!? \x1c\x85 a\x00b", "lorem ipsum " * 20_000, "z" * 50_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, "en", None if i % 3 == 0 else f"s{i % 3}", 0.5, "p") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_url_rules_and_vocabulary(spark):
    rules = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"))
    cases = {
        "http://EXAMPLE.com/en/1?x=casino": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://a.example.com/fr/#t": ("a.example.com", "/fr/", "com/", "allow"),
        "http://notexample.com": ("notexample.com", "", None, "allow"),
        "http://casino-win.org/": ("casino-win.org", "/", None, "block"),
        "http://casinos.org/alphabet": ("casinos.org", "/alphabet", None, "allow"),
        "http://free.org/bets": ("free.org", "/bets", None, "block"),
        "http://free.org/free": ("free.org", "/free", None, "allow"),
        "casino": ("", "", None, "block"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(cases)], "page_id long, url string, host string, rule string")
    found = judge_urls(pages, UrlJudge(rules)).orderBy("page_id").select("host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in found] == list(cases.values())


def test_bpe_equals_the_library_and_so_does_the_store(spark, docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, library = bpe.tokenizer_file(spark, "word_bpe_49k.json"), Tokenizer.from_file(path)
    found = {r.doc_id: r for r in bpe.encode_decode(docs, tokenizer).collect()}
    stored = sorted(token_store.store_tokens(docs, tokenizer).collect())
    start = 0
    for row, place in zip(docs.orderBy("doc_id").collect(), stored):
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert found[row.doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[row.doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
        whole = np.array([*ids, 2], dtype="<u4")
        # The last document comes twice; equal rows differ in their start alone.
        assert tuple(place) == (row.doc_id, start, len(whole), zlib.crc32(whole.tobytes()))
        start += len(whole)
    assert bpe.encode_decode(empty, tokenizer).count() == token_store.store_tokens(empty, tokenizer).count() == 0


def test_bpe_of_random_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = bpe.PairEncoder(file.read())
    library, draw = Tokenizer.from_file(path), random.Random(5)
    texts = ["".join(draw.choices("aabcdeéßñ'st re vel  \n.,!<|>漢Σ😀12", k=40)) for _ in range(3_000)]
    for text, (ids, _) in zip(texts, encoder.texts(texts)):
        assert ids == " ".join(map(str, library.encode(text, add_special_tokens=False).ids)), text


def test_codes_give_every_id_alone_and_together():
    ids = np.array([0, 255, 256, 65_535, 65_536, 2**32 - 1, *np.random.default_rng(0).integers(0, 70_000, 3_000)], dtype=np.uint32)
    codes = token_store.Codes(*token_store.Codes.encode(ids))
    assert codes.all().tolist() == ids.tolist() == [codes[i] for i in range(len(codes))]


def test_mix_reaches_targets(spark, empty):
    rows = [(i, "w " * (i % 50 + 1), None, [None, "a", "b", "é"][i % 4] if i < 300 else "b", 0.0, "p") for i in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mix_sources(docs).collect()
    size, taken, target = {}, {}, {}
    source = {r[0]: r[3] for r in rows}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        size[source[r.doc_id]] = size.get(source[r.doc_id], 0) + r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        target[source[r.doc_id]] = r.target
    wanted, left, full = {}, 1.5 * sum(size.values()), dict(zip(["a", "b", "é", None], [3, 1, 2, 3]))
    while full:  # share out, fix what is over its limit, and share the rest again
        level = left / sum(full.values())
        over = [s for s in full if level * full[s] > 2 * size[s]]
        for s in over or list(full):
            wanted[s] = min(level * full[s], 2 * size[s])
            if over:
                left -= wanted[s]
            del full[s]
    assert target == pytest.approx(wanted)
    assert all(abs(taken[s] - wanted[s]) <= 50 for s in size)  # the longest document

    # One queue after the other, then all readings by finish time until the budget is used up.
    place = F.xxhash64(F.lit(7), "doc_id")
    readings, order = [], docs.orderBy(F.pmod(place, F.lit(mixing.SLICES)), place).select("doc_id").collect()
    for name in size:
        end, queue = 0, [r.doc_id for r in order if source[r.doc_id] == name] * 2
        for doc_id in queue:
            end += doc_id % 50 + 1
            readings.append((end / target[name], "" if name is None else f"+{name}", doc_id))
    left, words = int(1.5 * sum(size.values())), dict.fromkeys(source, 0)
    for _, _, doc_id in sorted(readings):
        words[doc_id] += min(left, doc_id % 50 + 1)
        left -= min(left, doc_id % 50 + 1)
    assert {r.doc_id: r.taken for r in found} == words and left == 0
    assert mixing.mix_sources(empty).count() == mixing.take_mix(empty).count() == 0


def test_mixed_documents_keep_their_columns_and_come_in_order(docs):
    named = docs.withColumns({"finish": F.lit("f"), "finishes": F.lit("g"), "size": F.lit("h")})
    mixed = mixing.take_mix(named)
    rows = mixed.collect()
    assert mixed.columns == named.columns and {(r.finish, r.finishes, r.size) for r in rows} == {("f", "g", "h")}
    assert {r.doc_id for r in rows} <= {3 * i for i, t in enumerate(TEXTS) if (t or "").strip(" \t")}
    own = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    times, seen = [], {}
    for r in rows:
        if r.doc_id != rows[-1].doc_id and own[r.doc_id].size and r.doc_id < 3 * (len(TEXTS) - 1):  # one row an id
            first = own[r.doc_id]
            times.append(first.virtual_finish + seen.get(r.doc_id, 0) * first.source_size / first.target)
            seen[r.doc_id] = seen.get(r.doc_id, 0) + 1
    assert times and times == sorted(times)


def test_fingerprints_follow_similarity(spark, docs, empty):
    found = {r.doc_id: r for r in fingerprint.compare_fingerprints(docs).collect()}
    texts = {3 * i: t or "" for i, t in enumerate(TEXTS)}
    for i, (doc_id, text) in enumerate(list(texts.items())[:-1]):
        new = fingerprint.edited(text, texts[3 * i + 3])
        assert found[doc_id].n_chars == len(text) == len(new) or len(texts[3 * i + 3]) < len(text) // 4
        assert found[doc_id].edited_sha256 == hashlib.sha256(new.encode()).hexdigest()
    assert found[12].fingerprint == found[15].fingerprint and found[12].near_next == 1
    assert fingerprint.compare_fingerprints(empty).count() == 0
    printer, draw = fingerprint.Fingerprinter(), random.Random(1)
    words = [str(draw.random()) for _ in range(2_000)]
    one, other = " ".join(words[:1_500]), " ".join(words[500:])
    assert printer.likeness(printer.sketch(one), printer.sketch(other)) == pytest.approx(0.5, abs=0.12)


@pytest.fixture
def many_tasks(spark):
    """Small shuffles stay in as many tasks as large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_fingerprints_keep_documents_with_large_ids(spark, many_tasks):
    """Ids that a double can't hold give the same rows as small ones."""
    texts = [f"document {i} " + " ".join(str(i * k) for k in range(20)) for i in range(300)]
    found = []
    for start, step in ((0, 1), (2**60 + 1, 1001), (-(2**60) - 1, 7)):
        rows = spark.createDataFrame([(start + step * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
        compared = fingerprint.compare_fingerprints(rows).collect()
        found.append(sorted(((r.doc_id - start) // step, *r[1:]) for r in compared))
    assert [r[0] for r in found[0]] == list(range(300))
    assert found[1] == found[0] and found[2] == found[0]


def test_held_out_accuracy(spark, sf001, empty, docs):
    tables = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels")]
    langs = language.identify_languages(tables[0]).join(tables[0], "doc_id").filter("held_out")
    assert langs.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    good = quality.score_quality(*tables).join(tables[1], "doc_id").filter("held_out")
    assert good.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    toxic = toxicity.score_toxicity(*tables).join(tables[1], "doc_id").filter("held_out")
    rates = {r[0]: r[1] for r in toxic.groupBy("toxic").agg(F.avg("predicted")).collect()}
    assert rates[0] < 0.02 and rates[1] > 0.5
    for score in (quality.score_quality, toxicity.score_toxicity):
        assert score(empty, tables[1]).count() == 0
        assert score(docs, tables[1].limit(0)).count() == docs.count()
    unknown = language.identify_languages(docs).filter("doc_id < 9").collect()
    assert {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)}
    assert language.identify_languages(empty).count() == 0


def test_documents_without_any_known_language_stay(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(unlabelled)
    assert kept.columns == docs.columns
    with_letters = [3 * i for i, t in enumerate(TEXTS) if any(c.isalpha() for c in t or "")]
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*with_letters, 3 * (len(TEXTS) - 1)])


def test_language_spans_follow_a_change():
    words = {"aa": "kata mata rata lata", "bb": "ziro viro miro piro"}
    counts = [language.trigram_counts([text] * 50) for text in words.values()]
    labeller = language.LanguageLabeller(list(words), *(np.stack(c) for c in zip(*counts)))
    (best, share, spans), = labeller.label([" ".join([words["aa"]] * 3 + [words["bb"]] * 2)])
    assert (best, spans) == ("aa", [{"lang": "aa", "words": 12}, {"lang": "bb", "words": 8}]) and share == pytest.approx(0.6)


def test_terms_of_words_without_spaces_between():
    terms = lambda text: set(toxicity.text_terms(text).tolist())
    # Insults made up for the test: beside punctuation, spelt with dots, inside a clause and with vowel signs.
    for word, text in (
        ("idiot", "you,idiot/you"), ("idiot", "i.d.i.o.t"), ("idiot", "你是idiot吗"), ("白痴", "你真是个白痴吧"),
        ("バカ", "お前はバカだ。"), ("ควาย", "ไอ้ควายนี่"), ("मूर्ख", "तुम,मूर्ख!"),
    ):
        assert terms(word) and terms(word) <= terms(text), text
    assert terms("...") == terms(None) == set()


def test_factorization_machine_learns_pairs():
    terms = [np.array(t, dtype=np.int32) for t in ([1, 3], [1, 4], [2, 3], [2, 4])] * 100
    toxic = np.array([1.0, 0.0, 0.0, 0.0] * 100)  # only 1 with 3; neither alone
    model = toxicity.fit(terms, toxic, vector_decay=1e-5)
    scores = [model.raw(np.searchsorted(model.terms, [t for t in pair if t in model.terms])) for pair in ([1, 3], [1, 4], [2, 3])]
    assert scores[0] > 0 > max(scores[1:])


def test_number_signs_are_no_letters():
    signs = "½ ² ① Ⅷ ٣ 7 _"
    assert not language._LETTER.search(signs) and language._NOT_LETTERS.sub("", signs + "Straße語ª") == "Straße語ª"


def test_neutral_partners_count():
    """A group's name (2) is as frequent in clean texts as in toxic ones, but an insult (1) is worse beside it."""
    draw = np.random.default_rng(4)
    texts, toxic = [], []
    for terms, share, many in (([1], 0.5, 300), ([1, 2], 0.95, 150), ([2], 0.0, 450), ([], 0.02, 1_500)):
        for _ in range(many):
            texts.append(np.unique([*terms, *draw.integers(10, 200, 12)]).astype(np.int32))
            toxic.append(float(draw.random() < share))
    model = toxicity.fit(texts, np.array(toxic))
    raw = lambda *terms: model.raw(np.searchsorted(model.terms, terms))
    assert {1, 2} <= set(model.terms.tolist())
    assert raw(1, 2) > raw(1) + 1 and raw(2) < -1


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_class_prior_without_negatives(share):
    draw = np.random.default_rng(5)
    good = lambda n: draw.normal(1.0, 0.5, (n, 3))
    bad = lambda n: draw.normal(-1.0, 0.5, (n, 3))
    web = int(4_000 * share)
    positive, unlabelled = good(3_000), np.concatenate([good(web), bad(4_000 - web)])
    first = quality.fit_positive_unlabelled(positive, unlabelled, 0.5, steps=150)
    assert quality.class_prior(first.of_shapes(positive), first.of_shapes(unlabelled)) == pytest.approx(share, abs=0.05)
