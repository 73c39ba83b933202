"""Language identification from several kinds of evidence, fused by Bayes' rule.

The text gives a likelihood for each language, from byte trigrams. A declared language (the
``lang`` of a page's markup, or a catalogue entry) is right most of the time, and so weighs
in as further evidence. The prior comes from where the text was found: the languages seen
on its host, smoothed towards those of the host's address suffix, and these towards the
whole corpus, so a host with few texts hardly counts.

All of this only weighs the learned languages against each other. A text in none of them is
told by its trigrams, which are far less likely than is usual for texts of the best language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.text import LOWER, byte_class, column_bytes, runs, spare_name
from gridspark.session import materialize

# Different texts of each declared language that its trigram counts are learned from, about.
FIT_TEXTS = 1_500
BUCKETS = 1 << 14
# Neighbouring trigrams overlap, so each counts as a part of an independent observation.
TRIGRAM_WEIGHT = 0.3
DECLARED_RIGHT = 0.9
PRIOR_TEXTS = 20.0
LEAST_PROBABILITY = 0.5
# A declared language is a mistake if fewer of its texts look most like the others declared so.
_LEAST_AGREEING = 0.25
# A text this many standard deviations less likely than is usual for its language is in another.
UNKNOWN_DEVIATIONS = 5.0
# The least standard deviation between long texts of a language, in mean log-probability.
_LEAST_SPREAD = 0.3
# Digits and marks are the same in all languages. Only trigrams of other characters count.
_WORDY = byte_class(lambda b: b >= 0x80 or 0x61 <= b <= 0x7A or b in b" '\n")


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each byte trigram of letters and spaces, and where those of each text begin and end."""
    data, offsets = column_bytes(texts)
    codes = LOWER[data].astype(np.uint32)
    joined = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    buckets = (joined * np.uint32(2654435761)) >> np.uint32(18)
    wordy = _WORDY[data]
    wordy = wordy[:-2] & wordy[1:-1] & wordy[2:]
    upto = np.concatenate([[0], np.cumsum(wordy)])
    edges = np.stack([offsets[:-1], np.maximum(offsets[1:] - 2, offsets[:-1])])
    return buckets[wordy], upto[np.minimum(edges, len(wordy))]


def _learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, int], np.ndarray] = {}
    for whole in batches:
        for batch in runs(whole, "text"):
            buckets, (start, stop) = _trigrams(batch.column("text"))
            for declared, half, a, b in zip(batch.column("declared").to_pylist(), batch.column("half").to_pylist(), start, stop):
                own = counts.setdefault((declared, half), np.zeros(BUCKETS, np.int64))
                own += np.bincount(buckets[a:b], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([declared for declared, _ in counts], pa.string()),
            pa.array([half for _, half in counts], pa.int64()),
            pa.array([own.tobytes() for own in counts.values()], pa.binary()),
        ],
        names=["declared", "half", "counts"],
    )


def _logs(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.5) / (counts + 0.5).sum(axis=-1, keepdims=True))


def _agreement(languages: list[str], tables: np.ndarray):
    """Arrow function: whether each text looks most like its declared language, by the half it is not in.

    With it go the number of its trigrams and their mean log-probability.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in runs(whole, "text"):
                buckets, (start, stop) = _trigrams(batch.column("text"))
                found = []
                for declared, half, a, b in zip(batch.column("declared").to_pylist(), batch.column("half").to_pylist(), start, stop):
                    if b > a:
                        means = tables[1 - half][:, buckets[a:b]].mean(axis=1)
                        found.append((declared, languages[int(means.argmax())] == declared, int(b - a), float(means.max())))
                declared, agrees, trigrams, mean = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(declared, pa.string()), pa.array(agrees, pa.bool_()), pa.array(trigrams, pa.int64()), pa.array(mean, pa.float64())],
                    names=["declared", "agrees", "trigrams", "mean"],
                )

    return rows


def _sample(texts: DataFrame, fit_texts: int) -> DataFrame:
    """About ``fit_texts`` different texts of each declared language, chosen by a hash, in two halves."""
    known = texts.where(F.col("declared").rlike("^[a-z]{2,3}$") & (F.length("text") > 0))
    known = known.select("declared", "text", F.xxhash64("text").alias("hash"))
    sizes = materialize(known.groupBy("declared").agg(F.approx_count_distinct("hash").alias("different")))
    chosen = F.pmod("hash", F.lit(1 << 40)) < F.lit(float(fit_texts << 40)) / F.col("different")
    sample = known.join(F.broadcast(sizes), "declared").where(chosen).groupBy("declared", "hash").agg(F.any_value("text").alias("text"))
    return materialize(sample.select("declared", "text", F.shiftright("hash", 41).bitwiseAND(F.lit(1)).alias("half")))


def _usual_range(table: np.ndarray, trigrams: np.ndarray, means: np.ndarray) -> tuple[float, float, float]:
    """The usual mean log-probability of a language's texts, its variance between texts, and that of one trigram.

    The variance between texts is bounded so that no long text passes that a table of equal
    probabilities would explain better.
    """
    single = float((np.exp(table) * table**2).sum() - (np.exp(table) * table).sum() ** 2)
    usual = float(np.median(means))
    between = np.mean((means - usual) ** 2 - single / (TRIGRAM_WEIGHT * trigrams))
    most = max(_LEAST_SPREAD, (usual + np.log(BUCKETS)) / UNKNOWN_DEVIATIONS)
    return usual, float(np.clip(between, _LEAST_SPREAD**2, most**2)), single


def learn_languages(texts: DataFrame, fit_texts: int = FIT_TEXTS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their log-probability of each trigram bucket, and their usual ranges, from texts with ``declared``.

    Every declared language is learned from about ``fit_texts`` different texts, or all it
    has, however rare it is. One whose texts don't resemble each other more than they
    resemble other languages is taken for a mistake.
    """
    sample = _sample(texts, fit_texts)
    parts = (
        sample.repartition(8, "declared", "half")
        .mapInArrow(_learned, "declared string, half bigint, counts binary").collect()
    )
    counts: dict[str, np.ndarray] = {}
    for part in parts:
        counts.setdefault(part["declared"], np.zeros((2, BUCKETS), np.int64))[part["half"]] += np.frombuffer(part["counts"], np.int64)
    languages = sorted(counts)
    if languages:
        halves = np.stack([counts[name] for name in languages], axis=1)
        tables = np.where(halves.any(axis=2, keepdims=True), _logs(halves), -np.inf).astype(np.float32)
        judged = sample.mapInArrow(_agreement(languages, tables), "declared string, agrees boolean, trigrams bigint, mean double")
        own = F.when(F.col("agrees"), F.struct("trigrams", "mean"))
        rows = judged.groupBy("declared").agg(F.avg(F.col("agrees").cast("int")).alias("share"), F.collect_list(own).alias("own"))
        agreeing = {row["declared"]: np.array(row["own"]).T for row in rows.where(F.col("share") >= _LEAST_AGREEING).collect()}
        languages = sorted(agreeing)
    if not languages:
        return ["und"], np.zeros((1, BUCKETS)), np.array([[0.0, 1.0, 1.0]])
    table = _logs(np.stack([counts[name].sum(axis=0) for name in languages]))
    return languages, table, np.array([_usual_range(row, *agreeing[name]) for name, row in zip(languages, table)])


def _likelihoods(table: np.ndarray, ranges: np.ndarray):
    """Arrow function: each text's log-likelihood by language, and whether it is usual for the best of them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in runs(whole, "text"):
                buckets, (start, stop) = _trigrams(batch.column("text"))
                logs = np.zeros((len(table), batch.num_rows))
                for language, row in enumerate(table):
                    upto = np.concatenate([[0.0], np.cumsum(row[buckets])])
                    logs[language] = upto[np.minimum(stop, len(buckets))] - upto[np.minimum(start, len(buckets))]
                usual, between, single = ranges[logs.argmax(axis=0)].T
                trigrams = np.maximum(stop - start, 1)
                deviation = np.sqrt(between + single / (TRIGRAM_WEIGHT * trigrams))
                known = (stop == start) | (logs.max(axis=0) / trigrams >= usual - UNKNOWN_DEVIATIONS * deviation)
                logs = TRIGRAM_WEIGHT * (logs - logs.max(axis=0))
                kept = [batch.column(c) for c in batch.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(list(logs.T), pa.list_(pa.float64())), pc.and_(pc.greater(pc.utf8_length(batch.column("text")), 0), pa.array(known))],
                    names=[*[c for c in batch.schema.names if c != "text"], "logs", "told"],
                )

    return rows


def _normalised(logs: list[Column]) -> Column:
    """Probabilities in proportion to the exponentials of ``logs``."""
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    parts = F.array(*[F.exp(x - top) for x in logs])
    whole = F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)
    return F.transform(parts, lambda x: x / whole)


def _smoothed(df: DataFrame, keys: list[str], above: DataFrame | None, count: int) -> DataFrame:
    """Each group's share of every language, drawn towards the group ``above`` it."""
    sums = df.groupBy(*keys).agg(*[F.sum(F.col("belief")[i]).alias(f"s{i}") for i in range(count)])
    total = sum((F.col(f"s{i}") for i in range(count)), F.lit(0.0))
    if above is None:
        return sums.select(*keys, F.array(*[(F.col(f"s{i}") + 1) / (total + count) for i in range(count)]).alias("prior"))
    wider = above.withColumnRenamed("prior", "wider")
    joined = sums.join(wider, keys[:-1]) if keys[:-1] else sums.crossJoin(F.broadcast(wider))
    shares = [(F.col(f"s{i}") + PRIOR_TEXTS * F.col("wider")[i]) / (total + PRIOR_TEXTS) for i in range(count)]
    return joined.select(*keys, F.array(*shares).alias("prior"))


def identify_language(
    texts: DataFrame,
    text: str = "text",
    declared: str | None = None,
    suffix: str | None = None,
    host: str | None = None,
    keys: tuple[str, ...] = ("doc_id",),
    fit_texts: int = FIT_TEXTS,
) -> DataFrame:
    """The most probable language of each whole text.

    ``declared``, ``suffix`` and ``host`` name columns of strings. A column that isn't
    given, and a null in one, is no evidence: such rows share one unnamed suffix and host.
    The languages told apart are those declared by the texts themselves, each learned from
    about ``fit_texts`` of them.

    Returns one row per row of ``texts``: ``keys``, ``language``, ``probability`` and
    ``accepted``: whether there is text, in one of these languages, and its language is
    probable enough. A null or empty text gets the language that its other evidence suggests
    and is not accepted; a text in an unknown language gets the most similar one and is not
    accepted either. A text without letters has no language of its own and goes by the other
    evidence. Repeated rows are judged alike. Other columns are ignored.
    """
    nothing = F.lit(None).cast("string")
    named = {c: F.lower(F.col(x)) if x else nothing for c, x in (("declared", declared), ("suffix", suffix), ("host", host))}
    rows = texts.select(
        *[F.col(k).alias(f"key{n}") for n, k in enumerate(keys)],
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.regexp_extract(named["declared"], "^[a-z]+", 0).alias("declared"),
        F.coalesce(named["suffix"], F.lit("")).alias("suffix"),
        F.coalesce(named["host"], F.lit("")).alias("host"),
    )
    languages, table, ranges = learn_languages(rows, fit_texts)
    count = len(languages)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    found = rows.mapInArrow(_likelihoods(table, ranges), schema + ", logs array<double>, told boolean")
    wrong = np.log((1 - DECLARED_RIGHT) / max(1, count - 1))
    learned = F.col("declared").isin(languages)
    evidence = [
        F.col("logs")[i] + F.when(learned, F.when(F.col("declared") == name, float(np.log(DECLARED_RIGHT))).otherwise(float(wrong))).otherwise(0.0)
        for i, name in enumerate(languages)
    ]
    found = materialize(found.withColumn("logs", F.array(*evidence)).drop("declared"))
    logs = [F.col("logs")[i] for i in range(count)]

    beliefs = found.where("told").select("suffix", "host", _normalised(logs).alias("belief"))
    whole = materialize(_smoothed(beliefs, [], None, count))
    suffixes = _smoothed(beliefs, ["suffix"], whole, count)
    hosts = materialize(_smoothed(beliefs, ["suffix", "host"], suffixes, count))
    placed = found.join(hosts, ["suffix", "host"], "left").crossJoin(F.broadcast(whole.withColumnRenamed("prior", "overall")))
    prior = F.coalesce("prior", "overall")
    judged = placed.withColumn("belief", _normalised([logs[i] + F.log(prior[i]) for i in range(count)]))
    top = F.array_max("belief")
    return judged.select(
        *[F.col(f"key{n}").alias(k) for n, k in enumerate(keys)],
        F.array(*[F.lit(name) for name in languages])[F.array_position("belief", top).cast("int") - 1].alias("language"),
        top.alias("probability"),
        (F.col("told") & (top >= LEAST_PROBABILITY)).alias("accepted"),
    )


def page_evidence(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Pages with ``text`` (their markup taken off), and ``declared``, ``suffix`` and ``host``."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    address = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]+)", 1))
    return pages.withColumns(
        {
            "text": F.trim(F.regexp_replace(bare, r"\s+", " ")),
            "declared": F.regexp_extract(html, r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1),
            "host": address,
            "suffix": F.regexp_extract(address, r"([^.]+)$", 1),
        }
    )


def in_known_language(docs: DataFrame, key: str = "doc_id", **evidence) -> DataFrame:
    """The documents whose language is accepted, with all their columns.

    Of rows that share a key, all stay if one does.
    """
    name = spare_name(docs, "_unknown")
    judged = identify_language(docs, keys=(key,), **evidence).groupBy(F.col(key).alias(name)).agg(F.max("accepted").alias("known"))
    return docs.join(judged.where("NOT known").select(name), docs[key].eqNullSafe(F.col(name)), "left_anti")
