"""Order-independent document fingerprints that can be updated.

A text is a multiset of passages: its lines, cut further at sentence ends. Each passage is
hashed to a wide vector, and the fingerprint is the sum of these vectors, each field modulo
2^32. So the order of passages doesn't matter, and a passage is added or removed by adding or
subtracting its vector, without the rest of the text.

The vector has three parts: the number of passages, the fields of two 64-bit hashes, which
tell unequal texts apart, and 128 single bits. Sums of bits, seen as plus and minus one,
keep distances: two fingerprints are as alike as their texts share passages.

Two 32-bit fields are packed in each long. Everything is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.text import spare_name

_PASSAGE_END = r"\s*\n\s*|(?<=[.!?])\s+"
_FIELD = 0xFFFFFFFF
_BIT_PAIR = 0x0000000100000001


def _pack(high: Column, low: Column) -> Column:
    return F.shiftleft(high, 32).bitwiseOR(low.bitwiseAND(F.lit(_FIELD)))


def _high(x: Column) -> Column:
    return F.shiftrightunsigned(x, 32)


def _low(x: Column) -> Column:
    return x.bitwiseAND(F.lit(_FIELD))


def _plus(a: Column, b: Column) -> Column:
    return _pack(_high(a) + _high(b), _low(a) + _low(b))


def _minus(a: Column, b: Column) -> Column:
    return _pack(_high(a) - _high(b), _low(a) - _low(b))


def _hashes(passages: str, seed: int) -> Column:
    return F.transform(passages, lambda p: F.xxhash64(F.lit(seed), p))


def _bit_sums(hashes: str, bit: int) -> Column:
    """How many hashes have this bit set, and how many the bit 32 places above it."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(hashes, zero, lambda total, h: total + F.shiftrightunsigned(h, bit).bitwiseAND(F.lit(_BIT_PAIR)))


def with_fingerprint(df: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """Add ``output``, the fingerprint of each whole text, as an array of longs.

    All columns stay. A null text is empty, and an empty text has a fingerprint of zeros.
    Texts that differ only in the order of passages or in white space between them have
    equal fingerprints.
    """
    passages = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), _PASSAGE_END), lambda p: p != "")
    own, *hashes = (spare_name(df, name) for name in ("_passages", "_hash1", "_hash2"))
    hashed = df.withColumn(own, passages)
    for seed, name in enumerate(hashes, 1):
        hashed = hashed.withColumn(name, _hashes(own, seed))
    zero = F.lit(0).cast("bigint")
    fields = [F.size(own).cast("bigint")]
    fields += [F.aggregate(name, zero, _plus) for name in hashes]
    fields += [_bit_sums(name, bit) for name in hashes for bit in range(32)]
    return hashed.withColumn(output, F.array(*fields)).drop(own, *hashes)


def add(a: Column | str, b: Column | str) -> Column:
    """The fingerprint of two texts' passages together."""
    return F.zip_with(a, b, _plus)


def remove(a: Column | str, b: Column | str) -> Column:
    """The fingerprint of ``a`` without the passages of ``b``, which it must contain."""
    return F.zip_with(a, b, _minus)


def as_text(fingerprint: Column | str) -> Column:
    """A short string that is equal for equal fingerprints."""
    return F.sha2(F.concat_ws(",", F.transform(fingerprint, lambda x: x.cast("string"))), 256)


def likeness(a: Column | str, b: Column | str) -> Column:
    """About the share of passages two texts have in common, from 0 to 1; equal texts give 1.

    The estimate strays by about 0.1.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    count_a, count_b = _low(a[0]).cast("double"), _low(b[0]).cast("double")

    def signed(x: Column, count: Column) -> tuple[Column, Column]:
        return 2 * _high(x) - count, 2 * _low(x) - count

    def term(x: Column, y: Column) -> Column:
        (p, q), (r, s) = signed(x, count_a), signed(y, count_b)
        return F.struct((p * r + q * s).alias("dot"), (p * p + q * q + r * r + s * s).alias("norms"))

    terms = F.zip_with(F.slice(a, 4, 64), F.slice(b, 4, 64), term)
    start = F.struct(F.lit(0.0).alias("dot"), F.lit(0.0).alias("norms"))
    share = F.aggregate(
        terms,
        start,
        lambda t, x: F.struct((t["dot"] + x["dot"]).alias("dot"), (t["norms"] + x["norms"]).alias("norms")),
        lambda t: F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(2 * t["dot"], t["norms"]))),
    )
    return F.when(a == b, 1.0).otherwise(F.coalesce(share, F.lit(0.0)))
