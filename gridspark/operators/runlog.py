"""Run-log operators: request lines, stopwatch marks, timing reports and the event envelope.

Requests arrive as text ``mode,powmin,powmax`` at the gateway, or ``powmin,powmax`` at the
engines. Each engine run leaves stopwatch marks 0 (start), 1 (initialised) and 2
(computed) and replies with one two-line block per board size::

    **RESULTADO SPARK**
    tam=16; tempos: init=0.004, comp=0.894, tot=0.898

(the MPI engine's banner is ``**RESULTADO CORRETO**``). Everything here is built-in column
expressions; parsing happens inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import micros_between, parse_int32, seconds_text, strip_space

# Banner line per engine, as the engines print it.
BANNERS = {"spark": "**RESULTADO SPARK**", "mpi": "**RESULTADO CORRETO**"}

# Modes the gateway routes, compared case-sensitively.
MODES = ["mpi", "spark"]

# One reply block: the banner line, then the timing line, which must end the text or a line.
# (?m) anchors at line ends and (?d) makes only \n a line end, so "\r\n" lines do not match.
BLOCK_PATTERN = (
    r"(?md)^\*\*RESULTADO (SPARK|CORRETO)\*\*\n"
    r"tam=([0-9]+); tempos: init=([0-9]+)\.([0-9]{3}), comp=([0-9]+)\.([0-9]{3}), "
    r"tot=([0-9]+)\.([0-9]{3})$"
)

# Replies that report a failure start with one of these.
ERROR_PREFIXES = ["ERRO", "Modo desconhecido"]


def parse_requests(
    df: DataFrame, line: str = "line", endpoint: str = "endpoint", has_mode: bool | None = None
) -> DataFrame:
    """Add ``mode, powmin, powmax, status`` to a table of request lines.

    Gateway lines have three comma-separated fields, engine lines two (and a null mode).
    By default the ``endpoint`` column tells them apart; ``has_mode`` fixes the form for
    a whole table instead (for tables without an endpoint). Fields are stripped of Unicode
    white space; sizes must be ASCII integers within 32 bits. ``status`` is ``malformed``
    (then all parsed fields are null), ``unknown_mode`` for a gateway mode other than
    ``mpi`` or ``spark``, else ``ok``.
    """
    fields = F.split(F.col(line), ",", -1)
    if has_mode is None:
        gateway = F.col(endpoint) == F.lit("gateway")
    else:
        gateway = F.lit(has_mode)
    expected = F.when(gateway, F.lit(3)).otherwise(F.lit(2))

    def field(k: int) -> Column:
        return strip_space(F.get(fields, k))

    mode = F.when(gateway, field(0))
    powmin = parse_int32(F.when(gateway, field(1)).otherwise(field(0)))
    powmax = parse_int32(F.when(gateway, field(2)).otherwise(field(1)))
    malformed = (
        F.col(line).isNull() | (F.size(fields) != expected) | powmin.isNull() | powmax.isNull()
    )
    status = (
        F.when(malformed, F.lit("malformed"))
        .when(gateway & ~F.coalesce(mode.isin(MODES), F.lit(False)), F.lit("unknown_mode"))
        .otherwise(F.lit("ok"))
    )
    return df.select(
        "*",
        F.when(~malformed, mode).alias("mode"),
        F.when(~malformed, powmin).alias("powmin"),
        F.when(~malformed, powmax).alias("powmax"),
        status.alias("status"),
    )


def mark_times(marks: DataFrame) -> DataFrame:
    """Per run: ``t0, t1, t2``, the earliest usable reading of marks 0, 1 and 2.

    Marks other than 0, 1, 2 and null readings are ignored; ``mark_rows`` counts every row.
    One aggregate, combined map-side, so a run's marks never meet in one place before the
    shuffle.
    """
    def first(k: int) -> Column:
        return F.min(F.when((F.col("mark") == k) & F.col("ts").isNotNull(), F.col("ts"))).alias(f"t{k}")

    return marks.groupBy("run_id").agg(first(0), first(1), first(2), F.count(F.lit(1)).alias("mark_rows"))


def phase_durations(times: DataFrame) -> DataFrame:
    """Add ``init_us = t1-t0``, ``comp_us = t2-t1`` and ``tot_us = t2-t0`` in microseconds."""
    return times.select(
        "*",
        micros_between(F.col("t0"), F.col("t1")).alias("init_us"),
        micros_between(F.col("t1"), F.col("t2")).alias("comp_us"),
        micros_between(F.col("t0"), F.col("t2")).alias("tot_us"),
    )


def timing_report(engine: Column, side: Column, init_us: Column, comp_us: Column, tot_us: Column) -> Column:
    """The engine's two-line report, or null if a duration is null or negative."""
    banner = F.when(engine == "spark", F.lit(BANNERS["spark"])).when(engine == "mpi", F.lit(BANNERS["mpi"]))
    valid = F.lit(True)
    for us in (init_us, comp_us, tot_us):
        valid = valid & us.isNotNull() & (us >= 0)
    text = F.concat(
        banner, F.lit("\ntam="), side.cast("string"),
        F.lit("; tempos: init="), seconds_text(init_us),
        F.lit(", comp="), seconds_text(comp_us),
        F.lit(", tot="), seconds_text(tot_us),
    )
    return F.when(valid, text)


def run_timings(runs: DataFrame, marks: DataFrame) -> DataFrame:
    """Every run with its phase durations and report text.

    Marks of runs missing from ``runs`` drop out in the join.
    """
    times = phase_durations(mark_times(marks))
    joined = runs.join(times, "run_id", "left")
    report = timing_report(F.col("engine"), F.col("side"), F.col("init_us"), F.col("comp_us"), F.col("tot_us"))
    return joined.withColumn("report", report)


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The row with the largest ``order`` tuple per ``key``, as one map-side-combined max."""
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others if c not in order])
    best = df.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in others])


def parse_timing_report(df: DataFrame, report: str = "report") -> DataFrame:
    """One row per timing block of each reply: ``seq, engine, side, init_us, comp_us, tot_us``.

    A reply without any block gives one row with nulls and ``status`` ``error`` (it starts
    with ``ERRO`` or ``Modo desconhecido``) or ``unparsed``; blocks give ``ok``. Cut-off
    blocks do not match the pattern and are ignored. A number too large for 64 bits is null.
    """
    blocks = F.regexp_extract_all(F.coalesce(F.col(report), F.lit("")), F.lit(BLOCK_PATTERN), 0)
    exploded = df.select("*", F.posexplode_outer(blocks).alias("seq", "_block"))

    def group(k: int) -> Column:
        return F.regexp_extract(F.col("_block"), BLOCK_PATTERN, k)

    def micros(whole: int, frac: int) -> Column:
        seconds = F.try_multiply(group(whole).try_cast("long"), F.lit(1000000))
        return F.try_add(seconds, group(frac).try_cast("long") * F.lit(1000))

    has = F.col("_block").isNotNull()
    failed = F.coalesce(
        F.col(report).startswith(ERROR_PREFIXES[0]) | F.col(report).startswith(ERROR_PREFIXES[1]),
        F.lit(False),
    )
    engine = F.when(group(1) == "SPARK", F.lit("spark")).otherwise(F.lit("mpi"))
    return exploded.select(
        *df.columns,
        F.when(has, F.col("seq")).cast("int").alias("seq"),
        F.when(has, engine).alias("engine"),
        F.when(has, group(2).try_cast("long")).alias("side"),
        F.when(has, micros(3, 4)).alias("init_us"),
        F.when(has, micros(5, 6)).alias("comp_us"),
        F.when(has, micros(7, 8)).alias("tot_us"),
        F.when(has, F.lit("ok")).when(failed, F.lit("error")).otherwise(F.lit("unparsed")).alias("status"),
    )


def event_envelope(df: DataFrame, event: str = "event", data: str = "data", host: str = "host") -> DataFrame:
    """Add the log envelope's ``uuid``: a random version-4 UUID per row.

    ``data`` that is not text is rendered as JSON text. Spark seeds ``uuid()`` per
    partition, so a retried task regenerates the same values.
    """
    data_col = F.col(data)
    if df.schema[data].dataType.typeName() != "string":
        data_col = F.to_json(data_col)
    return df.withColumn(data, data_col).withColumn("uuid", F.expr("uuid()"))
