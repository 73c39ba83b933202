"""Benchmark decontamination: find passages of test items inside training documents.

*Winnowing* (Schleimer, Wilkerson and Aiken, SIGMOD 2003): of the hashed five-word grams in
each sliding window only the smallest is kept. Two texts that share a span of at least one
window keep the same gram there, so joining kept grams finds every such span, with no gap.
Each match is then extended to the whole window around the gram, which must agree word for
word (as a 128-bit hash).

An item shorter than the span is one window of its own length, and its gram is the whole
window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.bitmap import key_bitmap, maybe_present
from gridspark.llm.text import ALNUM_BYTES, gram_hashes, hashed_words, runs, spare_name
from gridspark.session import materialize

SPAN_WORDS = 10
GRAM_WORDS = 5

_WINDOW = "struct<size:int,gram:bigint,low:bigint,high:bigint,start:int>"
_FIELDS = pa.struct(
    [("size", pa.int32()), ("gram", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("start", pa.int32())]
)


def _windows(words, size: int, gram_words: int):
    """Every window of ``size`` words inside one text: first word, kept gram and hash pair."""
    count = max(len(words.hashes) - size + 1, 0)
    owner = words.texts
    at = np.flatnonzero(owner[:count] == owner[size - 1 :][:count])
    grams = gram_hashes(words.hashes, min(gram_words, size))
    kept = grams[:count]
    for shift in range(1, size - gram_words + 1):
        kept = np.minimum(kept, grams[shift : shift + count])
    return at, kept, owner


def _window_rows(sizes: list[int], gram_words: int, bitmap: bytes | None, span: int):
    """Arrow function: each text's word count and windows. Without a bitmap the texts are items."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in runs(whole, "text"):
                words = hashed_words(batch.column("text"), ALNUM_BYTES)
                found = []
                for size in sizes:
                    at, kept, owner = _windows(words, size, gram_words)
                    if bitmap is not None:
                        at = at[maybe_present(bitmap, kept[at])]
                    elif size < span:
                        at = at[words.counts[owner[at]] == size]
                    low, high = (gram_hashes(words.hashes, size, seed)[at] for seed in (1, 2))
                    found.append((np.full(len(at), size), kept[at], low, high, at - words.first[owner[at]], owner[at]))
                size, kept, low, high, start, owner = (np.concatenate(part) for part in zip(*found))
                order = np.argsort(owner, kind="stable")
                columns = [size.astype(np.int32), kept.view(np.int64), low.view(np.int64), high.view(np.int64), start.astype(np.int32)]
                structs = pa.StructArray.from_arrays([pa.array(c[order]) for c in columns], fields=list(_FIELDS))
                offsets = np.searchsorted(owner[order], np.arange(batch.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row"),
                        batch.column("id"),
                        pa.array(words.counts.astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets), structs),
                    ],
                    names=["row", "id", "n_words", "windows"],
                )

    return rows


def _tabulate(df: DataFrame, key: str, text: str, *how) -> DataFrame:
    kind = df.schema[key].dataType.simpleString()
    numbered = df.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))
    return materialize(
        numbered.mapInArrow(_window_rows(*how), f"row bigint, id {kind}, n_words bigint, windows array<{_WINDOW}>")
    )


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    doc_key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
    span: int = SPAN_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """How much of each document is made of passages of the items.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    Returns one row per row of ``docs``: ``doc_key, n_words, n_hit`` (words inside any
    shared window of ``span`` words) and ``items``, the sorted ids of the items met there,
    as strings. Other columns of the inputs are ignored.

    A null or empty text has no words and no hits, and a null or empty item is never met.
    Repeated documents are reported once each. Repeated items count once. An item without
    an id still marks words as hit but isn't listed. Without items nothing is hit.

    Only a 1 MB bitmap of item grams is sent to all tasks, so the items may be a table of
    any size. Documents are read once, and only windows whose gram is in the bitmap move.
    """
    window = ["size", "gram", "low", "high"]
    sized = _tabulate(items, item_key, text, list(range(1, span + 1)), gram, None, span)
    tests = materialize(sized.select(F.col("id").cast("string").alias("item"), F.inline("windows")).drop("start").distinct())
    sizes = sorted({span} | {r["size"] for r in tests.select("size").distinct().collect()})
    found = _tabulate(docs, doc_key, text, sizes, gram, key_bitmap(tests, F.col("gram")), span)

    met = tests.groupBy(*window).agg(F.collect_set("item").alias("met"))
    hits = found.select("row", F.inline("windows")).join(met, window)
    stop = F.col("size") + F.col("start")
    per_doc = hits.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", stop.alias("stop")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("met")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda seen, s: F.struct(
            F.greatest(seen["upto"], s["stop"]).alias("upto"),
            (seen["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(seen["upto"], s["start"]))).alias("n"),
        ),
        lambda seen: seen["n"].cast("bigint"),
    )
    return found.select("row", F.col("id").alias(doc_key), "n_words").join(
        per_doc.select("row", covered.alias("n_hit"), "items"), "row", "left"
    ).select(
        doc_key,
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_benchmark(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", **options) -> DataFrame:
    """The documents that share no window with any item, with all their columns."""
    name = spare_name(docs, "_hit")
    hit = benchmark_overlap(docs, items, doc_key, **options).where("n_hit > 0").select(F.col(doc_key).alias(name)).distinct()
    return docs.join(hit, docs[doc_key].eqNullSafe(F.col(name)), "left_anti")
