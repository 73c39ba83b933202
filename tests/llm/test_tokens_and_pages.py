"""Tokens, packing, web archives and page texts, over small rows made up for the test."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import time
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridspark.llm.extract import main_text, page_blocks
from gridspark.llm.packing import best_fit, pack_documents
from gridspark.llm.tokens import count_tokens, encoder, read_tokenizer
from gridspark.llm.warc import _members, list_archives, read_archives, write_archives

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES = os.path.join(FOLDER, "byte_bpe_50k.json")
TEXTS = ["Hello  world\n\n it's 42!", None, "", "Hello  world\n\n it's 42!", "日本語 <|endoftext|> é", "word " * 3000]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(BYTES)


@lru_cache
def cached_encoder():
    return encoder(*read_tokenizer(BYTES))


@settings(deadline=None)
@given(st.text(alphabet=st.characters(max_codepoint=0x2100), max_size=60))
def test_ids_equal_the_library(library, text):
    assert list(next(iter(cached_encoder()([text])))) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizer_files(name):
    assert [len(ids) > 0 for ids in encoder(*read_tokenizer(os.path.join(FOLDER, name)))(["some words", ""])] == [True, False]


def test_counts_come_from_the_cache_when_known(spark, tmp_path, library):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "x")], "doc_id long, text string")
    cache = str(tmp_path / "cache")
    expected = {(n, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for n, t in [*enumerate(TEXTS), (None, "x")]}
    assert {tuple(r) for r in count_tokens(docs, BYTES, cache).collect()} == expected
    assert spark.read.parquet(cache).count() == 5
    more = docs.unionByName(spark.createDataFrame([(99, "new text")], docs.schema))
    assert count_tokens(more, BYTES, cache).count() == 8
    assert spark.read.parquet(cache).count() == 6


def test_packed_pieces_restore_every_document(spark, library):
    docs = spark.createDataFrame([*enumerate(TEXTS), (0, TEXTS[0])], "doc_id long, text string")
    rows = pack_documents(docs, BYTES, capacity=64).collect()
    for n, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in rows if r.doc_id == n), key=lambda r: r.piece)[:: 2 if n == 0 else 1]
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) and r.length <= 64 for r in own)
        assert all(r.length == 64 for r in own[1:])
    for sequence in {r.sequence_id for r in rows}:
        held = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in held] == [0, *np.cumsum([n for _, n in held])[:-1]] and sum(n for _, n in held) <= 64
    assert pack_documents(docs.limit(0), BYTES).count() == 0


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_takes_the_tightest_open_sequence(lengths):
    lengths = sorted(lengths, reverse=True)
    sequence, offset = best_fit(np.array(lengths, int), 20)
    used: list[int] = []
    for length, s, o in zip(lengths, sequence, offset):
        fitting = [20 - u for u in used if u + length <= 20]
        if s == len(used):
            assert not fitting and o == 0
            used.append(length)
        else:
            assert used[s] == o and 20 - o == min(fitting)
            used[s] += length


PAGES = [
    (1, "http://a.org/x", "<html>" + "é" * 80), (2, "http://a.org/y\r\nX: y", "<html>" + "é" * 80), (3, None, "short"),
    (4, "u", "short"), (5, "u", None), (6, "u", "WARC/1.1\r\n\r\n" + "\x1f\x8b\x08" * 50), (7, "u", "long " * 50_000),
]


@pytest.mark.parametrize("range_bytes", [97, 1000, 1 << 25])
def test_archives_read_back_whole_from_any_byte_ranges(spark, tmp_path, range_bytes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    files = write_archives(pages, str(tmp_path / "archives"))
    records = read_archives(files, range_bytes).collect()
    assert len(records) == len(PAGES)
    for r in records:
        page = next(p for p in PAGES if r.record_id == f"urn:page:{p[0]}")
        payload = (page[2] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:1") if page[0] == 2 else ("response", None))
        assert r.payload == (None if page[0] == 2 else payload)
    assert list_archives(spark, str(tmp_path / "archives")).count() == files.count()


def test_reader_passes_over_what_is_no_record(spark, tmp_path):
    record = gzip.compress(b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n")
    path = tmp_path / "odd.warc.gz"
    path.write_bytes(b"\x1f\x8b\x08junk" + record + gzip.compress(b"not a record") + record + b"\x1f\x8b")
    files = spark.createDataFrame([(str(path), path.stat().st_size), (None, 5), (str(path), 0)], "path string, bytes long")
    assert [(r.record_type, r.payload) for r in read_archives(files, 40).collect()] == [("warcinfo", bytearray(b"abc"))] * 2


def test_table_cells_do_not_run_together():
    page = "<table><tr><th>City</th><th>Size</th></tr><tr><td>Oslo<td>Large</table>"
    assert [text for _, text in page_blocks(page)] == ["City", "Size", "Oslo", "Large"]


def test_blocks_of_a_page():
    page = """<html><head><title>t</title></head><body><nav>Menu</nav><div class="cookie-notice">Ok?</div>
    <article><h1>A &amp; B</h1><p>One <b>bold
    word<br><p>Two<script>var x="</p>";</script><aside>Side</aside><div id=comments><p>Nice!</div></article><footer>F</footer>"""
    assert [text for _, text in page_blocks(page)] == ["A & B", "One bold word", "Two"]
    assert page_blocks("") == page_blocks("<<<") [:0] and page_blocks("plain &lt;text") == [("", "plain <text")]


@pytest.mark.parametrize("start", [
    "<body class='has-sidebar no-comments search'>", "<html class=banner><body id=form>", "<main class='related'>", "<article class='comment'>",
    "<div id=content class='with-sidebar'>", "<div class='has-footer'>", "<div class='search-results'>", "<section class='header_image_post'>",
])
def test_names_that_do_not_cut(start):
    assert [text for _, text in page_blocks(f"{start}<p>Text</p><div class='page site-footer'>F</div><div id=main_nav-2>N</div>")] == ["Text"]


def test_articles_are_the_text_only_where_they_hold_most():
    post, card = f"<div class=post><p>{'Long story. ' * 9}</div>", "<article class=card><p>Read this next</article>"
    texts = lambda html: [text.split()[0] for _, text in page_blocks(html)]
    assert texts(post + card * 2) == ["Long", "Read", "Read"] and texts(card + post + card * 20) == ["Read", "Long", *["Read"] * 20]
    assert texts(f"<div>Aside</div><main>{post}</main>{card}") == ["Long", "Read"]
    assert [text for _, text in page_blocks("<div>Template text</div><article>Text</article><div>x</div>", {"/div"})] == ["Text"]


def test_repeated_branches_of_a_host_are_cut(spark):
    rows = [(n, f"http://site.org/{n}", f"<div class=promo-x>Buy now</div><div class=intro>Welcome here</div><div class=body><p>Story {n}</div>") for n in range(20)]
    rows += [(50, "http://other.org/", "<div class=intro>Welcome here</div>"), (51, None, None), (52, "x", "")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {n: f"Story {n}" for n in range(20)} | {50: "Welcome here", 51: "", 52: ""}


def test_copies_of_a_page_are_no_template(spark):
    page = "<script>visit({0})</script><div>{0}</div><article><p>{1}</article>"
    rows = [(n, f"http://few.org/{n}", page.format(n, "Same story")) for n in range(12)] + [(12, "http://few.org/x", page.format(0, "Another"))]
    rows += [(100 + n, f"http://many.org/{n}", page.format(n, f"Story {max(n, 79)}")) for n in range(100)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {n: "Same story" for n in range(12)} | {12: "Another"} | {100 + n: f"Story {max(n, 79)}" for n in range(100)}


def test_long_white_space_is_encoded():
    """More spaces in a row than the fast encoder can split."""
    path, text = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "a" + " " * 1_200_000 + "b"
    (ids,) = encoder(*read_tokenizer(path))([text])
    assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("broken", ["<a href=\"x' ", "<a \"><b '>", "<!", "<div>", "<div></ul>", "<a '\"> "])
def test_broken_markup_takes_time_in_proportion_to_its_length(broken):
    """Markup made up for the test, of which each piece is cut off."""
    page = "<p>Text</p>" + broken * (1_000_000 // len(broken))
    start = time.process_time()
    assert page_blocks(page)[0][1] == "Text"
    assert time.process_time() - start < 10


def test_a_tag_without_an_end_does_not_hide_later_text():
    assert [text for _, text in page_blocks("<p>One</p><p title=\"x>Two</p><p>Three</p>")] == ["One", "Two", "Three"]


def test_large_records_are_read_in_steps():
    content = b"WARC/1.0\r\n\r\n" + random.Random(1).randbytes(64 << 20)
    start = time.process_time()
    found = list(_members(pa.BufferReader(gzip.compress(content, 1)), 0, 1))
    assert found == [(0, content)] and time.process_time() - start < 10
