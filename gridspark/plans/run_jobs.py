"""Batch jobs over the gateway and engine logs: requests, runs, marks, replies, log events.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; jobs with outputs of their
own write them below ``gridspark.session.output_dir`` first and return the written table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import datetime

from gridspark.functions.columns import utc_date, utc_floor
from gridspark.operators import ordered as O
from gridspark.operators import runlog as R
from gridspark.operators.edits import STATE_SCHEMA, merge_edits, newer_edits, overlay_mask, state_as_of
from gridspark.plans.grid_jobs import load_cells
from gridspark.session import materialize, output_dir, table_home
from gridspark.sources.sinks import (
    upsert,
    write_and_reload,
    write_json_lines,
    write_next_snapshot,
    write_parquet,
)
from gridspark.sources.tables import read_table

REQUEST_COLUMNS = ["request_id", "received_at", "endpoint", "client", "mode", "powmin", "powmax", "status"]
RESPONSE_COLUMNS = ["request_id", "seq", "engine", "side", "init_us", "comp_us", "tot_us", "status", "captured_at"]


# ---------------------------------------------------------------------------- requests


def typed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per distinct ``request_id``, with its raw ``line`` kept."""
    raw = read_table(spark, data_dir, "gateway_requests").select(
        "request_id", "received_at", "endpoint", "client", "line"
    )
    return R.parse_requests(raw.distinct())


def gateway_request_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type request lines, write them, and quarantine malformed and unknown-mode lines."""
    typed = typed_requests(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = output_dir(spark, "gateway_request_ingest")
        bad = typed.where(F.col("status") != "ok").select(*REQUEST_COLUMNS, "line")
        write_parquet(bad, f"{out}/quarantine", partition_by=["status"], cluster_by=["request_id"])
        return write_and_reload(typed.select(*REQUEST_COLUMNS), f"{out}/requests")
    finally:
        typed.unpersist()


def request_status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct clients by endpoint and status, with every subtotal."""
    typed = typed_requests(spark, data_dir)
    return typed.cube("endpoint", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("client").alias("clients"),
    )


def late_request_rows(spark: SparkSession, data_dir: str, limit_seconds: int = 60) -> DataFrame:
    """Requests logged more than a minute after the gateway received them."""
    raw = read_table(spark, data_dir, "gateway_requests")
    delay = F.floor((F.unix_micros("logged_at") - F.unix_micros("received_at")) / F.lit(1000000)).cast("long")
    late = raw.where(F.unix_micros("logged_at") - F.unix_micros("received_at") > F.lit(limit_seconds * 1000000))
    return late.select(
        "request_id", "received_at", "logged_at", "gateway_host", delay.alias("delay_s")
    ).distinct()


def client_request_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` clients with most requests, and how many of theirs were well formed."""
    typed = typed_requests(spark, data_dir).where(F.col("client").isNotNull())
    per_client = typed.groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == "ok").alias("ok_requests")
    )
    top = per_client.orderBy(F.col("requests").desc(), F.col("client")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("client"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "client", "requests", "ok_requests")


def approx_distinct_clients_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact requests per UTC day and a HyperLogLog++ estimate of distinct clients."""
    raw = read_table(spark, data_dir, "gateway_requests").select("request_id", "received_at", "client").distinct()
    return raw.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("client", rsd).cast("long").alias("approx_clients"),
    )


def requested_vs_run_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted request: sizes asked for, runs made, sizes never run, runs not asked for.

    Sizes are counted arithmetically from ``powmin..powmax``, never expanded row by row,
    so a request for a huge range costs nothing extra.
    """
    ok = typed_requests(spark, data_dir).where(F.col("status") == "ok").select("request_id", "powmin", "powmax")
    runs = read_table(spark, data_dir, "engine_runs").select("run_id", "request_id", "p")
    joined = ok.join(runs, "request_id", "left")
    in_range = F.col("p").between(F.col("powmin"), F.col("powmax"))
    per = joined.groupBy("request_id").agg(
        F.max(F.greatest(F.col("powmax").cast("long") - F.col("powmin") + F.lit(1), F.lit(0))).alias("requested"),
        F.count("run_id").alias("runs"),
        F.count_distinct(F.when(in_range, F.col("p"))).alias("hit"),
        F.count_if(F.col("run_id").isNotNull() & ~in_range).alias("extra"),
    )
    return per.select(
        "request_id", "requested", "runs", (F.col("requested") - F.col("hit")).alias("missing"), "extra"
    )


# ----------------------------------------------------------------------- runs and marks


def run_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every engine run with its phase durations and timing report."""
    runs = read_table(spark, data_dir, "engine_runs")
    marks = read_table(spark, data_dir, "run_marks")
    return R.run_timings(runs, marks)


def run_timing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase durations and the two-line report per run, written as two tables."""
    cols = ["run_id", "request_id", "engine", "side", "init_us", "comp_us", "tot_us", "report"]
    out = output_dir(spark, "run_timing_report")
    table = write_and_reload(run_timings(spark, data_dir).select(*cols), f"{out}/timings")
    write_parquet(table.select("run_id", "report"), f"{out}/reports")
    return table


def _valid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    timed = run_timings(spark, data_dir)
    return timed.where(F.col("tot_us").isNotNull() & (F.col("tot_us") >= 0))


def engine_side_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run count, minimum, maximum, mean and lower median total time per engine and size."""
    valid = materialize(_valid_totals(spark, data_dir).select("engine", "side", "tot_us"))
    stats = valid.groupBy("engine", "side").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("tot_us").alias("min_tot_us"),
        F.max("tot_us").alias("max_tot_us"),
        F.avg("tot_us").cast("double").alias("mean_tot_us"),
    )
    median = O.lower_median(valid, ["engine", "side"], "tot_us").select(
        "engine", "side", F.col("tot_us").alias("median_tot_us")
    )
    return stats.join(median, ["engine", "side"])


def timing_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile total times per engine and size.

    ``percentile_approx`` keeps a mergeable sketch per group; ``accuracy = 10000`` bounds
    the rank error by ``runs / 10000``.
    """
    valid = _valid_totals(spark, data_dir)
    q = F.percentile_approx("tot_us", [0.5, 0.9, 0.99], accuracy)
    agg = valid.groupBy("engine", "side").agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
    return agg.select(
        "engine", "side", "runs",
        F.col("q")[0].cast("long").alias("p50_us"),
        F.col("q")[1].cast("long").alias("p90_us"),
        F.col("q")[2].cast("long").alias("p99_us"),
    )


def engine_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-median total time of each engine per size, and how many times slower Spark is."""
    valid = _valid_totals(spark, data_dir).select("engine", "side", "tot_us")
    med = O.lower_median(valid, ["engine", "side"], "tot_us")
    spark_m = med.where(F.col("engine") == "spark").select("side", F.col("tot_us").alias("spark_median_us"))
    mpi_m = med.where(F.col("engine") == "mpi").select("side", F.col("tot_us").alias("mpi_median_us"))
    both = spark_m.join(mpi_m, "side")
    ratio = F.when(F.col("mpi_median_us") != 0, F.col("spark_median_us") / F.col("mpi_median_us"))
    return both.select("side", "spark_median_us", "mpi_median_us", ratio.cast("double").alias("ratio"))


def runtime_anomalies(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Runs slower than ``factor`` times the lower median of their engine and size."""
    valid = materialize(_valid_totals(spark, data_dir).select("run_id", "engine", "side", "tot_us"))
    med = O.lower_median(valid, ["engine", "side"], "tot_us").select(
        "engine", "side", F.col("tot_us").alias("median_tot_us")
    )
    joined = valid.join(med, ["engine", "side"])
    slow = joined.where((F.col("median_tot_us") > 0) & (F.col("tot_us") > F.lit(factor) * F.col("median_tot_us")))
    return slow.select(
        "run_id", "engine", "side", "tot_us", "median_tot_us",
        (F.col("tot_us") / F.col("median_tot_us")).cast("double").alias("ratio"),
    )


def slowest_runs_topk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` slowest runs per engine and size (partial top-k before the shuffle)."""
    timed = run_timings(spark, data_dir).where(F.col("tot_us").isNotNull())
    order = Window.partitionBy("engine", "side").orderBy(F.col("tot_us").desc(), F.col("run_id"))
    ranked = timed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("engine", "side", F.col("rank").cast("int").alias("rank"), "run_id", "request_id", "tot_us")


def host_run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time since the previous submission on the same host, for every run."""
    runs = read_table(spark, data_dir, "engine_runs").select("run_id", "host", "submitted_at")
    prev = O.previous_in_order(runs, ["host"], ["submitted_at", "run_id"], ["run_id", "submitted_at"])
    return prev.select(
        "run_id", "host", "submitted_at", "prev_run_id",
        (F.unix_micros("submitted_at") - F.unix_micros("prev_submitted_at")).alias("gap_us"),
    )


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with a missing stopwatch mark or a negative phase duration."""
    timed = run_timings(spark, data_dir)
    missing = F.filter(
        F.array(*[F.when(F.col(f"t{k}").isNull(), F.lit(k)) for k in (0, 1, 2)]), lambda x: x.isNotNull()
    )
    negative = F.lit(False)
    for c in ("init_us", "comp_us", "tot_us"):
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    flagged = timed.select("run_id", "engine", "side", missing.alias("missing_marks"), negative.alias("negative"))
    return flagged.where((F.size("missing_marks") > 0) | F.col("negative"))


def engine_host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine host and UTC hour: runs, requests among them with a failed reply, and the share of incomplete runs.

    Runs are first summed per request, so a failed request counts once for each host and hour.
    """
    runs = read_table(spark, data_dir, "engine_runs").select(
        "run_id", "request_id", "host", utc_floor(F.col("submitted_at"), 3600).alias("hour_start")
    )
    failed = parsed_responses(spark, data_dir).where(F.col("status") == "error").select("request_id").distinct()
    bad = incomplete_runs(spark, data_dir).select("run_id", F.lit(1).alias("incomplete"))
    per_request = runs.join(bad, "run_id", "left").groupBy("host", "hour_start", "request_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count("incomplete").alias("incomplete")
    )
    known = per_request.join(failed.withColumn("failed", F.lit(True)), "request_id", "left")
    return known.groupBy("host", "hour_start").agg(
        F.sum("runs").alias("runs"),
        F.count_if("failed").alias("failed_replies"),
        (F.sum("incomplete") / F.sum("runs")).alias("incomplete_share"),
    )


def orphan_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct marks of unknown runs (``unknown_run``) or with a bad mark number (``bad_mark``)."""
    marks = read_table(spark, data_dir, "run_marks").distinct()
    known = read_table(spark, data_dir, "engine_runs").select("run_id", F.lit(True).alias("known"))
    joined = marks.join(known, "run_id", "left")
    reason = F.when(F.col("known").isNull(), F.lit("unknown_run")).when(
        ~F.col("mark").isin(0, 1, 2), F.lit("bad_mark")
    )
    return joined.select("run_id", "mark", "ts", "host", reason.alias("reason")).where(F.col("reason").isNotNull())


def engine_load_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per engine and UTC hour, with the trailing 24-hour total.

    The window runs over the hourly counts, at most 24 rows a day per engine.
    """
    runs = read_table(spark, data_dir, "engine_runs")
    hourly = runs.groupBy("engine", utc_floor(F.col("submitted_at"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("runs")
    )
    trailing = Window.partitionBy("engine").orderBy(F.unix_seconds("hour_start")).rangeBetween(-23 * 3600, 0)
    return hourly.withColumn("runs_24h", F.sum("runs").over(trailing).cast("long"))


def scaling_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of ``log2(comp_us)`` against ``p`` per engine.

    Spark's ``regr_*`` aggregates merge centred moments, so the fit is numerically stable
    and one pass.
    """
    timed = run_timings(spark, data_dir).where((F.col("comp_us") > 0) & (F.col("side") >= 8))
    y, x = F.log2(F.col("comp_us").cast("double")), F.col("p").cast("double")
    fit = timed.groupBy("engine").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
        (F.min("p") != F.max("p")).alias("_spread"),
    )
    def nullable(c: str):
        return F.when(F.col("_spread"), F.col(c)).cast("double").alias(c)
    return fit.select("engine", "n", nullable("slope"), nullable("intercept"), nullable("r2"))


def request_reply_compose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the reports of its runs in size order, each ending in a newline.

    A request's runs are few (one per board size), so collecting them per request is
    bounded; the texts are sorted and joined inside Spark.
    """
    timed = run_timings(spark, data_dir).where(F.col("request_id").isNotNull())
    per = timed.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.array_sort(F.collect_list(F.struct("side", "run_id", "report"))).alias("_parts"),
        F.count_distinct("engine").alias("_engines"),
        F.first("engine").alias("_engine"),
        F.count_if(F.col("report").isNull()).alias("_missing"),
    )
    text = F.array_join(F.transform("_parts", lambda x: F.concat(x["report"], F.lit("\n"))), "")
    result = per.select(
        "request_id",
        F.when(F.col("_engines") == 1, F.col("_engine")).alias("engine"),
        "runs",
        F.when(F.col("_missing") == 0, text).alias("reply"),
    )
    out = output_dir(spark, "request_reply_compose")
    return write_and_reload(result, f"{out}/replies")


def _asked_engine() -> Column:
    """The engine a request asks for: the gateway's mode, or the direct endpoint's own engine."""
    return F.when(F.col("endpoint") == "gateway", F.col("mode")).when(
        F.col("endpoint") == "spark_service", F.lit("spark")
    ).when(F.col("endpoint") == "mpi_wrapper", F.lit("mpi"))


def _requested_sizes() -> Column:
    return F.greatest(F.col("powmax").cast("long") - F.col("powmin") + F.lit(1), F.lit(0))


def engine_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ok request, the time either engine usually takes for its sizes, and the faster engine.

    An engine's usual time for a size is the lower median of its runs. Requested ranges may be
    huge, so they are never expanded: usual times are summed up once in size order, and a
    range's total is the difference of the sums at its two ends. Neighbouring sizes share a
    ``stretch``; a range that doesn't end in the stretch it starts in lacks some size.
    """
    usual = O.lower_median(_valid_totals(spark, data_dir), ["engine", "p"], "tot_us")
    by_size = Window.partitionBy("engine").orderBy("p")
    times = F.struct(
        (F.col("p") - F.row_number().over(by_size)).alias("stretch"),
        F.sum("tot_us").over(by_size.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.col("tot_us").alias("own"),
    )
    sums = materialize(
        usual.select("engine", "p", times.alias("times")).groupBy("p").agg(
            *[F.max(F.when(F.col("engine") == e, F.col("times"))).alias(e) for e in ("spark", "mpi")]
        )
    )
    ok = typed_requests(spark, data_dir).where(F.col("status") == "ok")
    ends = ok.select("request_id", _asked_engine().alias("engine"), "powmin", "powmax", _requested_sizes().alias("sizes"))
    for end in ("powmin", "powmax"):
        ends = ends.join(sums.toDF(end, f"{end}_spark", f"{end}_mpi"), end, "left")

    def total(engine: str) -> Column:
        low, high = F.col(f"powmin_{engine}"), F.col(f"powmax_{engine}")
        whole = F.when(low["stretch"] == high["stretch"], high["upto"] - low["upto"] + low["own"])
        return F.when(F.col("sizes") == 0, F.lit(0)).otherwise(whole).cast("long").alias(f"{engine}_us")

    faster = F.when(F.col("spark_us") < F.col("mpi_us"), F.lit("spark")).when(F.col("mpi_us") < F.col("spark_us"), F.lit("mpi"))
    return ends.select("request_id", "engine", "sizes", total("spark"), total("mpi")).withColumn("faster", faster)


def engine_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine and UTC hour: runs going, the most at the same moment, and the time with any.

    A run goes from its start mark up to, but not including, its end mark. Starts and ends are
    first netted per microsecond. Running totals are then taken over hours, over the seconds of
    an hour and over the moments of a second, so no task sorts more than a million moments,
    however many runs an hour has. Hours in which runs only continue are filled in.
    """
    hour_us, second_us = 3600 * 1000000, 1000000
    runs = run_timings(spark, data_dir).where("t2 > t0")
    ends = F.array(
        F.struct(F.unix_micros("t0").alias("us"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.unix_micros("t2").alias("us"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
    )
    moments = materialize(
        runs.select("engine", F.inline(ends)).groupBy("engine", "us").agg(
            F.sum("started").alias("started"), (F.sum("started") - F.sum("ended")).alias("net")
        )
        .withColumn("hour", F.col("us") - F.pmod("us", F.lit(hour_us)))
        .withColumn("second", F.col("us") - F.pmod("us", F.lit(second_us)))
    )
    seconds = moments.groupBy("engine", "hour", "second").agg(
        F.min("us").alias("first_us"), F.sum("net").alias("net"), F.sum("started").alias("started"),
        F.sum(F.when(F.col("us") == F.col("hour"), F.col("started") - F.col("net")).otherwise(0)).alias("ended_at_start"),
    )
    earlier = (Window.unboundedPreceding, -1)
    by_hour = Window.partitionBy("engine").orderBy("hour")
    hours = (
        seconds.groupBy("engine", "hour")
        .agg(*[F.sum(c).alias(c) for c in ("net", "started", "ended_at_start")], F.min("first_us").alias("first_us"))
        .withColumn("before", F.coalesce(F.sum("net").over(by_hour.rowsBetween(*earlier)), F.lit(0)))
        .withColumn("next_hour", F.lead("hour").over(by_hour))
    )
    by_second = Window.partitionBy("engine", "hour").orderBy("second")
    within = seconds.select(
        "engine", "hour", "second",
        F.coalesce(F.sum("net").over(by_second.rowsBetween(*earlier)), F.lit(0)).alias("before_second"),
        F.coalesce(F.lead("first_us").over(by_second), F.col("hour") + hour_us).alias("next_second_us"),
    ).join(hours.select("engine", "hour", "before"), ["engine", "hour"])
    by_moment = Window.partitionBy("engine", "second").orderBy("us")
    going = moments.select(
        "engine", "second", "us",
        F.sum("net").over(by_moment.rowsBetween(Window.unboundedPreceding, 0)).alias("since"),
        F.lead("us").over(by_moment).alias("next_us"),
    ).join(within, ["engine", "second"]).select(
        "engine", "hour", (F.col("before") + F.col("before_second") + F.col("since")).alias("going"),
        (F.coalesce("next_us", "next_second_us") - F.col("us")).alias("lasts_us"),
    )
    inside = going.groupBy("engine", "hour").agg(
        F.max("going").alias("peak"), F.sum(F.when(F.col("going") > 0, F.col("lasts_us")).otherwise(0)).alias("busy_us")
    )
    until_first = F.when(F.col("before") > 0, F.col("first_us") - F.col("hour")).otherwise(0)
    changing = hours.join(inside, ["engine", "hour"]).select(
        "engine", "hour", (F.col("before") - F.col("ended_at_start") + F.col("started")).alias("runs"),
        F.greatest("peak", F.when(until_first > 0, F.col("before"))).alias("peak"), (F.col("busy_us") + until_first).alias("busy_us"),
    )
    still = F.col("before") + F.col("net")
    steady = hours.where((still > 0) & (F.col("next_hour") > F.col("hour") + hour_us)).select(
        "engine", F.explode(F.sequence(F.col("hour") + hour_us, F.col("next_hour") - hour_us, F.lit(hour_us))).alias("hour"),
        still.alias("runs"), still.alias("peak"), F.lit(hour_us).alias("busy_us"),
    )
    return changing.where("runs > 0").unionByName(steady).select(
        "engine", F.timestamp_micros("hour").alias("hour_start"), *[F.col(c).cast("long").alias(c) for c in ("runs", "peak", "busy_us")]
    )


def runs_during_errors(spark: SparkSession, data_dir: str, wait_seconds: int = 120) -> DataFrame:
    """The runs that were going at each job or Spark error; errors without any have one row of nulls.

    A run without an end mark counts as going for ``wait_seconds``, as long as the gateway waits.
    """
    errors = read_table(spark, data_dir, "log_events").where(F.col("event").isin("job_error", "spark_error"))
    errors = errors.select("event_id", "event", "ts").dropDuplicates(["event_id"])
    start, end = F.unix_micros("t0"), F.coalesce(F.unix_micros("t2"), F.unix_micros("t0") + wait_seconds * 1000000)
    runs = run_timings(spark, data_dir).select("run_id", "engine", "request_id", F.col("t2").isNotNull().alias("finished"), start.alias("start"), end.alias("end"))
    going = O.intervals_at(runs.where("end > start"), errors.select("event_id", F.unix_micros("ts").alias("at")))
    return errors.join(going, "event_id", "left").select("event_id", "run_id", "event", "ts", "engine", "request_id", "finished")


def request_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each ok request to its engine and relay the engine's reply for the size sweep.

    The engine is the gateway mode, or the endpoint's own engine for direct requests. The
    sweep is every size ``p`` from ``powmin`` to ``powmax``; the reply is the timing report
    of the engine's first run of each size, in size order. ``reply`` is null while a
    requested size has no timed run on that engine; ``answered`` counts the sizes that have.
    """
    ok = typed_requests(spark, data_dir).where(F.col("status") == "ok")
    routed = ok.select("request_id", "client", _asked_engine().alias("engine"), "powmin", "powmax")
    runs = run_timings(spark, data_dir).select("request_id", "engine", "p", "run_id", "report")
    first = runs.groupBy("request_id", "engine", "p").agg(F.min(F.struct("run_id", "report")).alias("_r"))
    joined = routed.alias("r").join(
        first.alias("f"),
        (F.col("r.request_id") == F.col("f.request_id"))
        & (F.col("r.engine") == F.col("f.engine"))
        & F.col("p").between(F.col("powmin"), F.col("powmax")),
        "left",
    ).select("r.*", "p", "_r")
    requested = _requested_sizes()
    per = joined.groupBy("request_id", "client", "engine", "powmin", "powmax").agg(
        F.count_if(F.col("_r.report").isNotNull()).alias("answered"),
        F.array_sort(F.collect_list(F.when(F.col("p").isNotNull(), F.struct("p", F.col("_r.report").alias("report"))))).alias("_parts"),
    )
    text = F.array_join(F.transform("_parts", lambda x: F.concat(x["report"], F.lit("\n"))), "")
    complete = F.col("answered") == requested
    return per.select(
        "request_id", "client", "engine", "powmin", "powmax",
        requested.alias("sizes"), "answered", F.when(complete, text).alias("reply"),
    )


# ------------------------------------------------------------------------------ replies


def latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request the capture with the latest ``captured_at`` (ties: larger ``response_id``)."""
    responses = read_table(spark, data_dir, "engine_responses")
    return R.latest_per_key(responses, "request_id", ["captured_at", "response_id"])


def parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed timing rows of each request's latest reply."""
    return R.parse_timing_report(latest_responses(spark, data_dir))


def newest_captures(rows: DataFrame) -> DataFrame:
    """All rows of each request's newest capture, that with the larger ``(captured_at, response_id)``."""
    newest = rows.groupBy("request_id").agg(F.max(F.struct("captured_at", "response_id")).alias("_w"))
    return rows.join(newest, "request_id").where(F.struct("captured_at", "response_id") == F.col("_w")).drop("_w")


def newer_captures(rows: DataFrame, current: DataFrame) -> DataFrame:
    """The rows of captures that ``current`` lacks or holds in an older capture."""
    known = current.groupBy("request_id").agg(F.max(F.struct("captured_at", "response_id")).alias("_w"))
    newer = F.col("_w").isNull() | (F.struct("captured_at", "response_id") > F.col("_w"))
    return rows.join(known, "request_id", "left").where(newer).drop("_w")


def response_ingest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse captured replies and upsert them into the timing results table.

    In the results table of this data folder, a newer capture of a request replaces all its
    rows. A run writes only the rows of newer captures. Error and unparsed replies are also
    written aside.
    """
    parsed = materialize(parsed_responses(spark, data_dir).select(*RESPONSE_COLUMNS, "response_id"))
    out = output_dir(spark, "response_ingest_upsert")
    write_parquet(parsed.where(F.col("status") != "ok"), f"{out}/quarantine")
    table = table_home(spark, "timing_results", data_dir)
    merged = upsert(spark, table, parsed.schema, lambda current: newer_captures(parsed, current), newest_captures)
    return merged.select(*RESPONSE_COLUMNS)


def response_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed latest replies per kind of failure, with first and last capture time."""
    latest = latest_responses(spark, data_dir)
    rep = F.col("report")
    before_colon = F.substring_index(rep, ":", 1)
    first_line = F.substring_index(rep, "\n", 1)
    kind = (
        F.when(rep.isNull(), F.lit("null_report"))
        .when(rep == "", F.lit("empty"))
        .when(rep.startswith("ERRO"), F.when(F.instr(rep, ":") > 0, before_colon).otherwise(first_line))
        .when(rep.startswith("Modo desconhecido"), F.lit("unknown_mode"))
    )
    return (
        latest.select(kind.alias("kind"), "captured_at")
        .where(F.col("kind").isNotNull())
        .groupBy("kind")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("captured_at").alias("first_at"),
            F.max("captured_at").alias("last_at"),
        )
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end outcome per request: rejected, answered, engine_error, unparsed or no_reply."""
    typed = typed_requests(spark, data_dir).select("request_id", "status")
    replies = parsed_responses(spark, data_dir).groupBy("request_id").agg(
        F.count_if(F.col("status") == "ok").alias("blocks"),
        F.bool_or(F.col("status") == "error").alias("_error"),
        F.bool_or(F.col("status") == "unparsed").alias("_unparsed"),
    )
    joined = typed.join(replies, "request_id", "left")
    outcome = (
        F.when(F.col("status") != "ok", F.lit("rejected"))
        .when(F.col("blocks") > 0, F.lit("answered"))
        .when(F.col("_error"), F.lit("engine_error"))
        .when(F.col("_unparsed"), F.lit("unparsed"))
        .otherwise(F.lit("no_reply"))
    )
    return joined.select(
        "request_id", "status", outcome.alias("outcome"), F.coalesce("blocks", F.lit(0)).cast("long").alias("blocks")
    )


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests for which no reply was ever captured."""
    ok = typed_requests(spark, data_dir).where(F.col("status") == "ok")
    captured = read_table(spark, data_dir, "engine_responses").select("request_id")
    return ok.join(captured, "request_id", "left_anti").select(
        "request_id", "received_at", "endpoint", "client", "mode", "powmin", "powmax"
    )


def reported_vs_marked_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed total time against stopwatch total time per request, engine and size."""
    reported = (
        parsed_responses(spark, data_dir)
        .where(F.col("status") == "ok")
        .groupBy("request_id", "engine", "side")
        .agg(F.min(F.struct("seq", "tot_us")).alias("_r"))
        .select("request_id", "engine", "side", F.col("_r.tot_us").alias("reported_tot_us"))
    )
    marked = (
        run_timings(spark, data_dir)
        .where(F.col("request_id").isNotNull() & F.col("tot_us").isNotNull())
        .groupBy("request_id", "engine", "side")
        .agg(F.min(F.struct("run_id", "tot_us")).alias("_m"))
        .select("request_id", "engine", "side", F.col("_m.run_id").alias("run_id"), F.col("_m.tot_us").alias("marked_tot_us"))
    )
    joined = reported.join(marked, ["request_id", "engine", "side"])
    return joined.select(
        "request_id", "engine", "side", "run_id", "reported_tot_us", "marked_tot_us",
        (F.col("reported_tot_us") - F.col("marked_tot_us")).alias("diff_us"),
    )


# --------------------------------------------------------------------------- log events


def event_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each distinct log record in the envelope and write it once as JSON lines.

    The envelope is materialised once before the JSON is written, so the UUIDs in the
    folder and in the returned table are the same values.
    """
    events = read_table(spark, data_dir, "log_events").distinct()
    wrapped = R.event_envelope(events).select("event_id", "ts", "event", "data", "host", "uuid")
    staged = materialize(wrapped)
    out = output_dir(spark, "event_log_export")
    write_json_lines(staged.select("event", "data", "host", "uuid"), f"{out}/events")
    return staged


def log_host_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per host, activity sessions split by more than ``gap_minutes`` of silence."""
    events = (
        read_table(spark, data_dir, "log_events")
        .where(F.col("host").isNotNull())
        .select("event_id", "host", "ts", "event")
        .distinct()
    )
    sessions = O.gap_sessions(events, ["host"], "ts", gap_minutes * 60)
    return sessions.groupBy("host", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event").isin("job_error", "spark_error")).alias("errors"),
    )


def log_event_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of dispatch and reply payloads; ``parsed`` is false for unreadable data.

    Payloads are parsed once into Spark's variant type, so a member's JSON type is checked
    exactly: an integer member must be a JSON integer, text must be a JSON string.
    """
    events = (
        read_table(spark, data_dir, "log_events")
        .where(F.col("event").isin("dispatch", "reply"))
        .select("event_id", "event", "data")
        .distinct()
    )
    # The parser stops after the first value. As the first of two array items, the payload
    # must end where the second begins.
    pair = F.expr("""try_parse_json('[' || data || ',"end of data"]')""")
    parsed = events.select("event_id", "event", pair.alias("_pair")).select(
        "event_id", "event", F.expr("variant_get(_pair, '$[0]')").alias("_v"),
        F.expr("try_variant_get(_pair, '$[1]', 'string') = 'end of data' AND variant_get(_pair, '$[2]') IS NULL").alias("_whole"),
    )
    is_object = F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT") & F.col("_whole"), F.lit(False))

    def member_type(name: str):
        return F.expr(f"schema_of_variant(variant_get(_v, '$.{name}'))")

    def integer(name: str):
        ok = member_type(name).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
        return F.when(ok, F.expr(f"try_variant_get(_v, '$.{name}', 'bigint')"))

    def number(name: str):
        t = member_type(name)
        ok = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        return F.when(ok, F.expr(f"try_variant_get(_v, '$.{name}', 'double')"))

    def text(name: str):
        return F.when(member_type(name) == "STRING", F.expr(f"try_variant_get(_v, '$.{name}', 'string')"))

    dispatch = is_object & (F.col("event") == "dispatch")
    reply = is_object & (F.col("event") == "reply")
    return parsed.select(
        "event_id",
        "event",
        is_object.alias("parsed"),
        F.when(dispatch, text("mode")).alias("mode"),
        F.when(dispatch, integer("powmin")).alias("powmin"),
        F.when(dispatch, integer("powmax")).alias("powmax"),
        F.when(reply, integer("bytes")).alias("bytes"),
        F.when(reply, number("ms")).alias("ms"),
    )


# -------------------------------------------------------------------------------- edits


def cell_edits_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cell edits into the cell-state table of this data folder.

    The latest edit wins, so older or repeated edits change nothing. Only positions whose
    winner changes are written.
    """
    edits = read_table(spark, data_dir, "cell_edits")
    table = table_home(spark, "cell_state", data_dir)
    return upsert(spark, table, STATE_SCHEMA, lambda current: newer_edits(edits, current), merge_edits)


def cell_state_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime.datetime = datetime.datetime(2026, 3, 16, tzinfo=datetime.timezone.utc),
) -> DataFrame:
    """Positions set at ``moment`` (an aware instant), from the full edit history."""
    edits = read_table(spark, data_dir, "cell_edits")
    return state_as_of(edits, F.lit(moment))


def current_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells from records overridden by the latest manual edit of each position.

    The mask is written as a new version of this data folder's mask table; readers take the
    newest version, so it replaces the previous mask without deleting it.
    """
    base = load_cells(spark, data_dir)
    merged = merge_edits(read_table(spark, data_dir, "cell_edits"))
    extents = read_table(spark, data_dir, "grids").select("grid_id", "rows", "cols")
    mask = materialize(overlay_mask(base, merged, extents))
    table = table_home(spark, "current_mask", data_dir)
    write_next_snapshot(mask, table)
    return mask


def late_record_report(spark: SparkSession, data_dir: str, late_seconds: int = 3600) -> DataFrame:
    """Per grid and UTC day of observation: records, late arrivals and the largest delay."""
    records = read_table(spark, data_dir, "cell_records").where(F.col("grid_id").isNotNull())
    records = records.select("record_id", "grid_id", "observed_at", "ingested_at").distinct()
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("observed_at")
    return records.groupBy("grid_id", utc_date(F.col("observed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(delay_us > F.lit(late_seconds * 1000000)).alias("late"),
        F.floor(F.max(delay_us) / F.lit(1000000)).cast("long").alias("max_delay_s"),
    )
