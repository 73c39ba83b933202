"""Aligned tokens of two tokenizers, against plain Python on whole texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from gridspark.llm import alignment
from gridspark.llm.perfect_hash import PerfectHash
from gridspark.llm.queries import aligned_tokens

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_text_tokens(texts):
    """Ids and bytes of each text by either library, without cutting the text."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a = Tokenizer.from_file(path(FILES[0]))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=path(FILES[1]))
    characters = {c: n for n, c in enumerate(_characters())}
    for text in texts:
        if not text:
            yield [], []
            continue
        of_a = a.encode(" " + text, add_special_tokens=False).ids
        of_a = [(n, bytes(characters[c] for c in a.id_to_token(n))) for n in of_a]
        of_b = [(n, bytes([int(b.id_to_piece(n)[3:5], 16)]) if b.is_byte(n) else b.id_to_piece(n).replace("▁", " ").encode()) for n in b.encode(text)]
        same = all(b"".join(x for _, x in side) == (" " + text).encode() for side in (of_a, of_b))
        yield (of_a, of_b) if same else ([], [])


def _characters() -> list[str]:
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(n) if n in shown else chr(next(hidden)) for n in range(256)]


def spans(tokens):
    at = 0
    for n, spelled in tokens:
        yield n, at, at + len(spelled)
        at += len(spelled)


def brute_force(texts):
    linked, told = [], []
    for of_a, of_b in whole_text_tokens(texts):
        a, b = list(spans(of_a)), list(spans(of_b))
        linked.append([(x, y) for x, s, e in a for y, t, f in b if s < f and t < e])
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        inside = lambda side, low, high: ",".join(str(n) for n, s, e in side if low <= s and e <= high)
        told.append((len(a), len(b), ";".join(f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *ends], ends)), len(ends)))
    counts = Counter(pair for links in linked for pair in set(links))
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(n, most.get(x, 0))
    for links, (n_a, n_b, groups, n_groups) in zip(linked, told):
        yield n_a, n_b, n_groups, len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), groups


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["thereof", "Haus", "don't", "naïve", "x=1;", "<s>", "</s>", "<|endoftext|>", "日本語", "3.14", "▁", "\t", "", "\n", " ", "🙂", "ab", "\x1c"]
    made = [rng.choice([" ", " ", " ", "  ", "\n"]).join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(60)]
    return [None, "", " ", "a", " a ", "  b  c", "ab ab", "ab ab", " " * 70, "word " * 3000, *made, *made[:9]]


@pytest.mark.parametrize("table_pairs", [alignment.TABLE_PAIRS, 40])
def test_alignment_equals_overlaps_of_whole_texts(spark, texts, monkeypatch, table_pairs):
    """Also with several tables of pairs, and with repeated rows."""
    monkeypatch.setattr(alignment, "TABLE_PAIRS", table_pairs)
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(5)
    if table_pairs < 100:
        docs = docs.where("doc_id < 40")
        texts = texts[:40]
    got = alignment.align_tokens(docs, path(FILES[0]), path(FILES[1])).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == list(brute_force(texts))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(docs, path(FILES[0]), path(FILES[1])).count() == 0


def test_result_of_the_job(spark, odd_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    got = {r["doc_id"]: r for r in aligned_tokens(spark, odd_dir).collect()}
    assert got.keys() == texts.keys()
    sample = [n for n in sorted(texts) if len(texts[n] or "") < 900][:60]
    for n, (of_a, of_b) in zip(sample, whole_text_tokens([texts[n] for n in sample])):
        assert (got[n]["n_a"], got[n]["n_b"]) == (len(of_a), len(of_b))
        assert (got[n]["groups_sha256"] == "") == (not of_a)
    (groups,) = [g for *_, g in brute_force([texts[sample[0]]])]
    assert got[sample[0]]["groups_sha256"] == hashlib.sha256(groups.encode()).hexdigest()


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 50_000))
    found = PerfectHash(keys)
    assert sorted(found.slots(keys)) == list(range(len(keys)))
    assert len(PerfectHash(keys[:0]).slots(keys[:3])) == 3
