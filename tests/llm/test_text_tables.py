"""Operators on documents, against plain Python, over small rows made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from gridspark.llm.decontaminate import benchmark_overlap, without_benchmark
from gridspark.llm.fingerprints import add, as_text, likeness, remove, with_fingerprint
from gridspark.llm.jaccard import _cut, _level, linked_groups, one_of_each_group
from gridspark.llm.language import identify_language, in_known_language
from gridspark.llm.quality import fit_trees, good_documents, score_quality
from gridspark.llm.sharding import lookup_table, place_rows

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, lang string, source string, id string, size long"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["Ash", "birch", "cedar", "elm", "fir", "élan", "oak7", "Pine", "yew", "larch"]) + str(rng.randrange(40)) for _ in range(words))


def table(spark, texts, first_id: int = 1):
    """Documents with two extra columns whose names an operator might use itself."""
    return spark.createDataFrame([(first_id + n, t, "en", f"s{n % 2}", "x", n) for n, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def copies() -> list[str | None]:
    """Texts with exact and near copies, ties, short, empty, missing and very long ones."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", "  \n", "One", "one", "One two", "ONE TWO", prose(rng, 20_000)]
    for _ in range(12):
        words = prose(rng, rng.choice([9, 12, 60, 200])).split()
        for changes in (0, 0, 1, 2, 5, 12):
            near = list(words)
            for _ in range(changes):
                near[rng.randrange(len(near))] = f"changed{rng.randrange(999)}"
            texts.append(" ".join(near))
    return texts


def brute_groups(texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        count = max(1, len(found) - words + 1) if found else 0
        sets.append({tuple(found[i : i + words]) for i in range(count)})
    group = list(range(1, len(texts) + 1))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {(n + 1, len(s), g) for n, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, copies, words, percent):
    got = linked_groups(table(spark, copies), words=words, percent=percent).collect()
    assert {tuple(r) for r in got} == brute_groups(copies, words, percent) and len(got) == len(copies)


def test_large_group_of_near_copies_is_split_over_leaves(spark, monkeypatch):
    monkeypatch.setattr("gridspark.llm.jaccard.LEAF_POINTS", 8)
    rng = random.Random(2)
    base = prose(rng, 120).split()
    texts = [" ".join([*base[:at], f"new{at}", *base[at + 1 :]]) for at in range(60)]
    assert {tuple(r) for r in linked_groups(table(spark, texts)).collect()} == brute_groups(texts, 5, 80)


@pytest.mark.parametrize("percent", [70, 75, 80, 90, 99])
def test_sets_are_rarely_cut_again(percent):
    rng, again = np.random.default_rng(1), []
    for at in [*range(2, 24)] * 5 + [34]:
        least, differ, spare = _level(at, percent)
        if differ:
            grams = np.sort(rng.integers(0, 1 << 64, -(-percent * least // 100), dtype=np.uint64))
            again.append((np.diff(_cut(grams, differ + spare)) == 0).sum() >= spare)
    assert np.mean(again) < 0.05


def test_one_document_of_each_group_stays(spark, copies):
    docs = table(spark, copies)
    docs = docs.unionByName(docs.where("doc_id = 9")).unionByName(table(spark, ["no id"]).selectExpr("cast(null as long) doc_id", *DOCS.replace(",", "").split()[2::2]))
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    expected = {g for _, _, g in brute_groups(copies, 5, 80)}
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted(expected | {-1})


def test_passages_equal_brute_force(spark):
    rng = random.Random(3)
    items = [prose(rng, n) for n in (25, 10, 11, 3, 1)] + [None, "", "..."]
    texts = [prose(rng, 300) for _ in range(6)] + [None, "", items[3].upper(), "a " + items[0] + " b " + items[0]]
    for n, item in enumerate(items[:4]):
        texts.append(prose(rng, 40) + ", " + item[:-1] + "! " + prose(rng, 40))
        texts.append(prose(rng, n) + " " + " ".join(item.split()[:10]))
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    expected = []
    for n, text in enumerate(texts):
        own, hit, met = words(text), set(), set()
        for item_id, item in enumerate(items):
            w = words(item)
            size = min(10, len(w))
            windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    met.add(str(item_id))
        expected.append((n + 1, len(own), len(hit), sorted(met)))
    tests = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    docs = table(spark, texts)
    assert sorted(tuple(r) for r in benchmark_overlap(docs, tests).collect()) == expected
    clean = without_benchmark(docs, tests)
    assert {r.doc_id for r in clean.collect()} == {d for d, _, hit, _ in expected if not hit} and clean.columns == docs.columns


def test_fingerprints_ignore_order_and_can_be_updated(spark):
    a, b, c = "First line.", "Second one! A third?", "Another passage."
    texts = [f"{a}\n{b}", f"{b}\n\n{a}", b, a, "", None, f"{a}\n{a}", c, f"{a}\n{b}\n{c}"]
    marked = with_fingerprint(table(spark, texts))
    got = {r.doc_id: r.fingerprint for r in marked.collect()}
    assert got[1] == got[2] and got[5] == got[6] == [0] * 67 and len({tuple(v) for v in got.values()}) == 7
    one = marked.where("doc_id = 3").selectExpr("fingerprint x").crossJoin(marked.where("doc_id = 4").selectExpr("fingerprint y"))
    both = one.select(add("x", "y").alias("sum"), remove(add("x", "y"), "y").alias("back"), "x", likeness("x", "x"), as_text("x")).first()
    assert both["sum"] == got[1] and both["back"] == both["x"] and both[3] == 1.0 and len(both[4]) == 64


def test_likeness_follows_shared_passages(spark):
    lines = [f"passage number {n}." for n in range(200)]
    pairs = [(" ".join(lines[:100]), " ".join(lines[start : start + 100])) for start in (0, 25, 50, 100)]
    df = spark.createDataFrame(pairs, "a string, b string")
    df = with_fingerprint(with_fingerprint(df, "a", "x"), "b", "y").select(likeness("x", "y").alias("near"))
    assert [r.near for r in df.collect()] == pytest.approx([1, 0.75, 0.5, 0], abs=0.2)


def test_quality_on_texts_not_learned_from(spark):
    rng = random.Random(4)
    texts = [prose(rng, 80) if n % 3 else " | ".join(prose(rng, 60).upper().split()) + "!!" for n in range(300)] + [None, ""]
    labels = spark.createDataFrame([(n + 1, int(n % 3 > 0)) for n in range(300)] + [(None, 1), (7, None)], "doc_id long, quality int")
    docs = table(spark, texts)
    scores = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    held = {r.doc_id: r.score for r in score_quality(docs, labels.where("doc_id % 2 = 0")).collect()}
    right = [(held[n + 1] >= 0.5) == (n % 3 > 0) for n in range(0, 300, 2)]
    assert sum(right) / len(right) > 0.95
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert good_documents(docs, labels).columns == docs.columns


def test_trees_split_where_classes_differ():
    rows = np.random.default_rng(0).random((2000, 3)).astype(np.float32)
    classes = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(int)
    model = fit_trees(rows[:1500], classes[:1500])
    assert ((model.probability(rows[1500:]) > 0.5) == classes[1500:]).mean() > 0.97


def test_language_from_text_declaration_and_host(spark):
    rng = random.Random(6)
    english, german = "the of and to in that is was for with".split(), "der die und das von mit ist nicht ein auf".split()
    rows = [(n, " ".join(rng.choices(german if n % 2 else english, k=30)), "de" if n % 2 else "EN", f"h{n % 2}") for n in range(200)]
    rows += [(200, "der und die mit das ist", "en", None), (201, None, None, "h1"), (202, "", "xx", "h0"), (203, "7", None, "h1"), (204, "7", None, "h0")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: (r.language, r.accepted) for r in identify_language(df, declared="lang", host="source").collect()}
    assert all(got[n] == (("de" if n % 2 else "en"), True) for n in range(200))
    assert got[200] == ("de", True) and got[201] == ("de", False) and got[202] == ("en", False)
    assert got[203] == ("de", True) and got[204] == ("en", True)
    assert in_known_language(df, declared="lang", host="source").count() == 203


def test_rare_languages_are_learned_and_mistaken_ones_are_not(spark):
    rng = random.Random(8)
    english, polish = "the of and to in that is was for with".split(), "nie jest na do się że przez oraz który tylko".split()
    rows = [(n, " ".join(rng.choices(english, k=20)), "xx" if n % 200 == 0 else "en") for n in range(2000)]
    rows += [(n, " ".join(rng.choices(polish, k=20)), "pl") for n in range(2000, 2008)]
    got = identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), declared="lang", fit_texts=300)
    assert {r.doc_id: (r.language, r.accepted) for r in got.collect()} == {n: ("pl" if n >= 2000 else "en", True) for n, _, _ in rows}


def test_texts_in_no_learned_language_are_not_accepted(spark):
    rng = random.Random(9)
    english, spanish = "the of and to in that is was for with".split(), "el de que y la en un ser se no por con".split()
    rows = [(n, " ".join(rng.choices(spanish if n % 2 else english, k=30)), "es" if n % 2 else "en") for n in range(200)]
    # Made up for the test: sentences in other languages, one of them declared wrongly, and random keys.
    rows += [
        (200, "Il presidente ha incontrato ieri i rappresentanti delle regioni per discutere della nuova legge sul lavoro", None),
        (201, "Prezydent spotkał się wczoraj z przedstawicielami regionów, aby omówić nową ustawę o pracy", "en"),
        (202, "Президент встретился вчера с представителями регионов", "ru"), (203, "总统昨天会见了各地区的代表讨论新的劳动法以及未来", None),
        (204, "asdkjh qwlekj zxmcnb qpwoei alskdj zmxncb qowieu tyrueiw ghfjdk vbcnxm", "es"), (205, "the 4556 7375 8689 9855 and +1 (168) 555-5254 of", "en"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in in_known_language(df, declared="lang").collect()} == {*range(200), 205}


def test_shards_are_even_and_stable(spark):
    names = [f"n{i}" for i in range(7)]
    before, after = lookup_table(names, 1009), lookup_table(names[:-1], 1009)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 6)
    assert moved < 0.2 * 1009
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 6), (None, "c", 7)], "k long, shard string, slot long")
    placed = place_rows(df, ["k"], names).collect()
    assert len(placed) == 3 and len({r.shard for r in placed if r.k == 1}) == 1 and {r.shard for r in placed} <= set(names)


def test_empty_tables(spark):
    docs = table(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for empty in (
        linked_groups(docs), benchmark_overlap(docs, items), with_fingerprint(docs), score_quality(docs, labels),
        identify_language(docs, declared="lang"), place_rows(docs, ["doc_id"], ["a"]),
    ):
        assert empty.count() == 0
    assert without_benchmark(table(spark, ["x", None]), items).count() == 2


def test_columns_with_an_operators_own_names_stay(spark):
    rows = [(1, "one two three", "a", 1, 2, 3, 4, 5), (2, "four five six", "b", 1, 2, 3, 4, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, _hash1 int, _passages int, _BAD int, _hit int, _unknown int")
    items = spark.createDataFrame([("x", "One two three")], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert with_fingerprint(docs).drop("fingerprint").collect() == docs.collect()
    assert without_benchmark(docs, items).collect() == docs.where("doc_id = 2").collect()
    assert good_documents(docs, labels).columns == in_known_language(docs).columns == docs.columns
    assert len(place_rows(docs, ["shard"], ["s1", "s2"]).collect()) == 2
