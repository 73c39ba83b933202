"""Token counts with a cache by content.

Counting tokens is the dear part, and crawls bring the same texts again and again. The
cache holds one count for each pair of content digest and tokenizer digest. A run joins its
texts to it, encodes each distinct missing text once, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.text import runs
from gridspark.session import materialize

_CACHE = "digest binary, tokenizer string, n_tokens bigint"

# The split rule of byte-level BPE vocabularies.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters that every Unicode version puts in the same class: Latin, and common punctuation.
_SETTLED = re.compile("[\x00-ɏ‐-‧‰-›€™]*")


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for 256, 257 and so on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def encoder(name: str, content: bytes, special: bool = True) -> Callable[[list[str]], Iterator[np.ndarray]]:
    """A function from texts to their token ids, by the library the file is made for.

    ``.json`` files are for tokenizers, ``.model`` files for sentencepiece. No begin, end or
    padding tokens are added and nothing is truncated; special strings inside a text are
    treated as the library does by default, or as ordinary text without ``special``. Plain
    byte-level BPE files are run by tiktoken, several times faster with the same ids, except on
    texts that it can't split (about a million spaces in a row) and on texts with characters
    whose Unicode class may differ between the two libraries.
    """
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: (np.array(pieces.encode(t), dtype=np.uint32) for t in texts)

    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(content.decode("utf-8"))
    whole.no_truncation()
    whole.no_padding()
    whole.encode_special_tokens = not special

    def slow(text: str) -> np.ndarray:
        return np.array(whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    spec = json.loads(content)
    splitter, model = spec.get("pre_tokenizer") or {}, spec["model"]
    byte_level = (
        model.get("type") == "BPE"
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and all(t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in spec["added_tokens"])
    )
    if not byte_level:
        return lambda texts: map(slow, texts)

    import tiktoken

    characters = byte_characters()
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(characters[c] for c in k): v for k, v in model["vocab"].items() if k not in added}
    fast = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)
    allowed = "all" if special else set()

    def encode(text: str) -> np.ndarray:
        if _SETTLED.fullmatch(text):
            try:
                return fast.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
            except ValueError:  # its splitter has given up
                pass
        return slow(text)

    return lambda texts: map(encode, texts)


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """A tokenizer file's name and content; a few MB that are sent to the tasks."""
    with open(path, "rb") as f:
        return path.rsplit("/", 1)[-1], f.read()


def _count(name: str, content: bytes):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(name, content)
        for whole in batches:
            for batch in runs(whole, "text"):
                counts = [len(ids) for ids in encode(batch.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("digest"), pa.array(counts, pa.int64())], names=["digest", "n_tokens"]
                )

    return rows


def _cached(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer, one row for each digest; none when there is no cache yet."""
    try:
        stored = spark.read.schema(_CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], _CACHE)
    return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token count of every whole text, encoding only texts that ``cache`` doesn't know.

    ``tokenizer`` is the path of a tokenizer file and ``cache`` a folder, made when missing,
    to which new counts are appended. Returns one row per row of ``docs``: ``key, n_bytes``
    (of the UTF-8 text) and ``n_tokens``. Other columns are ignored.

    A null text counts as empty: no bytes, no tokens. Repeated texts are encoded once, and
    repeated rows are all returned. Two runs that add the same text at once do no harm.
    """
    spark = docs.sparkSession
    name, content = read_tokenizer(tokenizer)
    version = hashlib.sha256(name.encode() + b"\n" + content).hexdigest()
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    keyed = materialize(texts.select("id", F.octet_length("text").cast("bigint").alias("n_bytes"), "digest"))
    missing = texts.select("digest", "text").join(_cached(spark, cache, version), "digest", "left_anti").dropDuplicates(["digest"])
    new = missing.mapInArrow(_count(name, content), "digest binary, n_tokens bigint")
    new.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    return keyed.join(_cached(spark, cache, version), "digest", "left").select(F.col("id").alias(key), "n_bytes", "n_tokens")
