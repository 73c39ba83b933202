"""The text jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a result table.

They read ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html) and ``labels`` (doc_id, quality), apply one operator to the whole table,
and bring its result into a compact form.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.alignment import align_tokens
from gridspark.llm.decontaminate import benchmark_overlap
from gridspark.llm.extract import main_text
from gridspark.llm.jaccard import linked_groups
from gridspark.llm.language import identify_language, page_evidence
from gridspark.llm.packing import pack_documents
from gridspark.llm.quality import GOOD, score_quality
from gridspark.llm.sharding import place_rows
from gridspark.llm.tokens import count_tokens
from gridspark.llm.warc import read_archives, write_archives
from gridspark.session import output_dir

TOKENIZER = "byte_bpe_50k.json"
OTHER_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
SHARDS = [f"shard-{n:02d}" for n in range(64)]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer(name: str = TOKENIZER) -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many words of them, and of which items."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, storing equal ones once, and list the records as read back from the archives."""
    files = write_archives(read_table(spark, data_dir, "pages"), output_dir(spark, "page-archives"))
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("bigint")
    return read_archives(files, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word sequences."""
    return linked_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and every web page; one of ``doc_id`` and ``page_id`` is null."""
    nothing = F.lit(None)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", nothing.cast("bigint").alias("page_id"), "text", F.col("lang").alias("declared"),
        nothing.cast("string").alias("suffix"), F.col("source").alias("host"),
    )
    pages = page_evidence(read_table(spark, data_dir, "pages")).select(
        nothing.cast("bigint").alias("doc_id"), "page_id", "text", "declared", "suffix", "host"
    )
    return identify_language(
        docs.unionByName(pages), declared="declared", suffix="suffix", host="host", keys=("doc_id", "page_id")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed the context length; the cache starts empty."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), default_tokenizer(), output_dir(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of the context length."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer(), capacity=CONTEXT_TOKENS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents. A quarter of them, by a checksum of the id, is never learned from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard that each document is placed on."""
    return place_rows(read_table(spark, data_dir, "documents").select("doc_id"), ["doc_id"], SHARDS)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual each document's pairs of tokens are in all of them."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"), default_tokenizer(), default_tokenizer(OTHER_TOKENIZER))
    said = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups", said).withColumnRenamed("groups", "groups_sha256")
