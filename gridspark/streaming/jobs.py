"""Structured Streaming jobs: tables read as streams, state kept in checkpoints.

Every job is a function that builds and starts a streaming query from explicit folders
(source, sink, checkpoint), plus a ``(spark, data_dir)`` entry point that runs it over a
table with ``availableNow`` and returns the sink's final content.

Exactly-once output without a transactional table format:

* every sink writes each micro-batch to a folder of its own; a batch replayed after it was
  written is skipped, so what readers have seen never changes;
* state tables are delta tables: a batch writes only the rows it changed, tagged with its
  epoch, so a batch costs its own size, not the table's. Reading merges the deltas
  (latest epoch per key for update-mode aggregates, sums for counts, the latest edit for
  cell state).

De-duplication and windowed counts keep exact state by default: every seen id and every
window stays in the checkpointed state store, because rows can arrive arbitrarily late
and an event-time watermark would silently drop them. Deployments that can guarantee a
lateness bound pass ``lateness`` (for example ``"6 days"``); the state is then evicted
behind a watermark on the event time. Copies of a row are identical, so ``(id, event
time)`` still identifies a row under a watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridspark.functions.columns import micros_between
from gridspark.operators import grid as G
from gridspark.operators import runlog as R
from gridspark.operators.edits import STATE_COLUMNS, STATE_SCHEMA, merge_edits
from gridspark.session import output_dir
from gridspark.sources.sinks import (
    batch_folder,
    batch_is_written,
    compact_after,
    compact_batches,
    complete_batches,
    read_batches,
    write_json_lines,
    write_parquet,
)
from gridspark.sources.tables import read_table, stream_table, table_path
from gridspark.streaming.deadlines import deadline_handler, read_reports


def _distinct(df: DataFrame, key: str, event_time: str, lateness: str | None) -> DataFrame:
    """Drop repeated ``key``s across micro-batches, with watermark eviction when bounded."""
    if lateness:
        return df.withWatermark(event_time, lateness).dropDuplicates([key, event_time])
    return df.dropDuplicates([key])

REQUEST_COLUMNS = ["request_id", "received_at", "endpoint", "client", "mode", "powmin", "powmax", "status"]
EVENT_COLUMNS = ["event_id", "ts", "event", "data", "host", "uuid"]


def _start(df: DataFrame, mode: str, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


EPOCH = "_epoch"


def _append_deltas(
    table_dir: str, prepare: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler writing the batch's changed rows, tagged with the epoch. It compacts the table by itself."""

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch_is_written(batch.sparkSession, table_dir, epoch):
            return
        rows = (prepare(batch) if prepare is not None else batch).withColumn(EPOCH, F.lit(epoch).cast("long"))
        write_parquet(rows, batch_folder(table_dir, epoch))
        compact_after(batch.sparkSession, table_dir, {"": ("parquet", rows.schema)}, epoch)

    return handle


def _deltas(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    tagged = T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])
    return read_batches(spark, table_dir, tagged)


def compact_deltas(spark: SparkSession, table_dir: str, schema: T.StructType) -> None:
    """Gather all of a delta table's batches so far in one folder."""
    tagged = T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())])
    compact_batches(spark, table_dir, {"": ("parquet", tagged)})


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """A delta table of update-mode rows: the row of the latest epoch per key."""
    rows = _deltas(spark, table_dir, schema)
    others = [c for c in schema.fieldNames() if c not in key]
    best = rows.groupBy(*key).agg(F.max(F.struct(EPOCH, *others)).alias("_b"))
    return best.select(*[F.col(c) if c in key else F.col(f"_b.{c}").alias(c) for c in schema.fieldNames()])


# ------------------------------------------------------------------------- event log


def ship_event_log(
    spark: SparkSession,
    source: str,
    sink_dir: str,
    checkpoint: str,
    lateness: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream log records into the JSON-lines event log, each ``event_id`` once.

    Each new event gets its UUID once: the batch is first written with its UUIDs to a
    Parquet ledger, and the JSON lines (keys ``event, data, host, uuid``, nulls written as
    JSON null) are written from that ledger into the same attempt folder, so both agree.
    The event log is the ``events`` sub-folder of each epoch's first finished attempt.
    """
    events = stream_table(spark, source, "log_events", max_files_per_trigger)
    fresh = _distinct(events, "event_id", "ts", lateness)
    wrapped = R.event_envelope(fresh).select(*EVENT_COLUMNS)

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch_is_written(batch.sparkSession, sink_dir, epoch, EVENT_LOG_PARTS):
            return
        attempt = batch_folder(sink_dir, epoch)
        write_parquet(batch, f"{attempt}/ledger")
        written = batch.sparkSession.read.parquet(f"{attempt}/ledger")
        write_json_lines(written.select("event", "data", "host", "uuid"), f"{attempt}/events")
        compact_after(batch.sparkSession, sink_dir, EVENT_LOG_PARTS, epoch)

    return _start(wrapped, "append", handle, checkpoint, available_now)


def event_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship ``log_events`` as a stream and return every event written, with its UUID."""
    out = output_dir(spark, "event_log_stream")
    _run(ship_event_log(spark, table_path(data_dir, "log_events"), f"{out}/sink", f"{out}/checkpoint"))
    return read_event_log(spark, f"{out}/sink")


EVENT_LOG_SCHEMA = "event_id bigint, ts timestamp, event string, data string, host string, uuid string"
EVENT_LOG_PARTS = {"ledger": ("parquet", EVENT_LOG_SCHEMA), "events": ("text", "value string")}


def read_event_log(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every shipped event with its UUID, from the ledgers of the finished batches."""
    return read_batches(spark, sink_dir, EVENT_LOG_SCHEMA, part="ledger", parts=EVENT_LOG_PARTS)


def compact_event_log(spark: SparkSession, sink_dir: str) -> None:
    """Gather the ledgers and JSON lines of all batches so far in one folder."""
    compact_batches(spark, sink_dir, EVENT_LOG_PARTS)


def event_log_folders(spark: SparkSession, sink_dir: str) -> list[str]:
    """The JSON-lines folders that make up the event log, one per finished or compacted batch."""
    return [f"{attempt}/events" for attempt in complete_batches(spark, sink_dir, EVENT_LOG_PARTS)]


# ---------------------------------------------------------------------------- edits


def stream_cell_edits(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert each micro-batch of cell edits into the cell-state snapshot table.

    The winner per position is the maximum ``(edited_at, edit_id)``, so late and repeated
    edits merge correctly in any order.
    """
    edits = stream_table(spark, source, "cell_edits", max_files_per_trigger)
    return _start(edits, "append", _append_deltas(table_dir, merge_edits), checkpoint, available_now)


def read_cell_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cell-state table: the latest edit per position over all batches' winners."""
    return merge_edits(_deltas(spark, table_dir, STATE_SCHEMA).drop(EPOCH))


def cell_state_schema() -> T.StructType:
    """Schema of the cell-state table."""
    return STATE_SCHEMA


def cell_edits_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all cell edits into the cell-state table and return its final version."""
    out = output_dir(spark, "cell_edits_stream_merge")
    _run(stream_cell_edits(spark, table_path(data_dir, "cell_edits"), f"{out}/cell_state", f"{out}/checkpoint"))
    return read_cell_state(spark, f"{out}/cell_state").select(*STATE_COLUMNS)


# ---------------------------------------------------------------------------- cells

CELL_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("grid_id", T.StringType()),
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("v", T.LongType()),
    ]
)


def stream_cell_counts(
    spark: SparkSession,
    source: str,
    grids: DataFrame,
    table_dir: str,
    checkpoint: str,
    lateness: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-cell counts of distinct valid records as records stream in.

    Seen ``record_id``s live in the de-duplication state and the per-cell counts in the
    aggregation state, both in the checkpoint. Records are validated by a stream-static
    join with the catalogue; every cell a batch changes is written with its new count.
    """
    records = stream_table(spark, source, "cell_records", max_files_per_trigger)
    fresh = _distinct(records, "record_id", "observed_at", lateness)
    classified = G.classify_records(fresh, grids)
    counts = classified.where(F.col("reason").isNull()).groupBy(*G.KEY).agg(F.count(F.lit(1)).alias("v"))
    return _start(counts, "update", _append_deltas(table_dir), checkpoint, available_now)


def read_cell_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The per-cell counts table: each cell's latest count."""
    return read_latest(spark, table_dir, CELL_COUNT_SCHEMA, list(G.KEY))


def grid_cells_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``cell_records`` into per-cell counts and return the final counts table."""
    out = output_dir(spark, "grid_cells_stream")
    grids = read_table(spark, data_dir, "grids")
    _run(stream_cell_counts(spark, table_path(data_dir, "cell_records"), grids, f"{out}/cells", f"{out}/checkpoint"))
    return read_cell_counts(spark, f"{out}/cells")


WINDOW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("grid_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("records", T.LongType()),
    ]
)


def stream_cell_activity(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    lateness: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly record counts per grid by observation time, updated as records arrive.

    A windowed aggregate in update mode keeps open windows in the checkpointed state until
    the watermark passes them; every updated window replaces its row in the table.
    """
    records = stream_table(spark, source, "cell_records", max_files_per_trigger)
    fresh = _distinct(records.where(F.col("grid_id").isNotNull()), "record_id", "observed_at", lateness)
    counts = fresh.groupBy("grid_id", F.window("observed_at", "1 hour")).agg(F.count(F.lit(1)).alias("records"))
    flat = counts.select(
        "grid_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "records"
    )
    return _start(flat, "update", _append_deltas(table_dir), checkpoint, available_now)


def read_cell_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hourly counts per grid: each window's latest update."""
    return read_latest(spark, table_dir, WINDOW_COUNT_SCHEMA, ["grid_id", "window_start"])


def cell_activity_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``cell_records`` into hourly per-grid counts and return the final table."""
    out = output_dir(spark, "cell_activity_windows_stream")
    _run(stream_cell_activity(spark, table_path(data_dir, "cell_records"), f"{out}/windows", f"{out}/checkpoint"))
    return read_cell_activity(spark, f"{out}/windows")


# ------------------------------------------------------------------------- requests

REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp, endpoint string, client string, mode string, "
    "powmin int, powmax int, status string"
)
REQUEST_PARTS = {"quarantine": ("parquet", f"{REQUEST_SCHEMA}, line string"), "requests": ("parquet", REQUEST_SCHEMA)}


def stream_requests(
    spark: SparkSession,
    source: str,
    sink_dir: str,
    checkpoint: str,
    lateness: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Type request lines as they arrive; append typed rows and quarantine bad lines."""
    raw = stream_table(spark, source, "gateway_requests", max_files_per_trigger)
    fresh = _distinct(raw, "request_id", "received_at", lateness)
    typed = R.parse_requests(fresh)

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch_is_written(batch.sparkSession, sink_dir, epoch, REQUEST_PARTS):
            return
        attempt = batch_folder(sink_dir, epoch)
        write_parquet(batch.select(*REQUEST_COLUMNS, "line"), f"{attempt}/staged")
        rows = batch.sparkSession.read.parquet(f"{attempt}/staged")
        write_parquet(rows.where(F.col("status") != "ok"), f"{attempt}/quarantine")
        write_parquet(rows.select(*REQUEST_COLUMNS), f"{attempt}/requests")
        compact_after(batch.sparkSession, sink_dir, REQUEST_PARTS, epoch)

    return _start(typed, "append", handle, checkpoint, available_now)


def gateway_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``gateway_requests`` through typing and return every typed request written."""
    out = output_dir(spark, "gateway_request_stream")
    _run(stream_requests(spark, table_path(data_dir, "gateway_requests"), f"{out}/sink", f"{out}/checkpoint"))
    return read_typed_requests(spark, f"{out}/sink")


def read_typed_requests(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every typed request written by the request stream."""
    return read_batches(spark, sink_dir, REQUEST_SCHEMA, part="requests", parts=REQUEST_PARTS)


RATE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("requests", T.LongType()),
    ]
)


def stream_request_rates(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    lateness: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Distinct requests per minute of receipt and status, updated as lines arrive."""
    raw = stream_table(spark, source, "gateway_requests", max_files_per_trigger)
    fresh = _distinct(raw, "request_id", "received_at", lateness)
    typed = R.parse_requests(fresh)
    counts = typed.groupBy(F.window("received_at", "1 minute"), "status").agg(F.count(F.lit(1)).alias("requests"))
    flat = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "status", "requests"
    )
    return _start(flat, "update", _append_deltas(table_dir), checkpoint, available_now)


def read_request_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-minute request counts by status: each window's latest update."""
    return read_latest(spark, table_dir, RATE_SCHEMA, ["window_start", "status"])


def request_rate_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``gateway_requests`` into per-minute status counts and return the final table."""
    out = output_dir(spark, "request_rate_windows_stream")
    _run(stream_request_rates(spark, table_path(data_dir, "gateway_requests"), f"{out}/rates", f"{out}/checkpoint"))
    return read_request_rates(spark, f"{out}/rates")


# ---------------------------------------------------------------------- log counts

EVENT_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("events", T.LongType()),
        T.StructField("hosts", T.LongType()),
    ]
)


def stream_event_counts(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    lateness: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Distinct events and hosts per event type and five-minute window, as events arrive.

    Hosts per window are few (gateway pods), so the window state keeps their set.
    """
    events = stream_table(spark, source, "log_events", max_files_per_trigger)
    fresh = _distinct(events, "event_id", "ts", lateness)
    counts = fresh.groupBy("event", F.window("ts", "5 minutes")).agg(
        F.count(F.lit(1)).alias("events"), F.size(F.collect_set("host")).cast("long").alias("hosts")
    )
    flat = counts.select(
        "event", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "events", "hosts"
    )
    return _start(flat, "update", _append_deltas(table_dir), checkpoint, available_now)


def read_event_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five-minute event counts per type: each window's latest update."""
    return read_latest(spark, table_dir, EVENT_COUNT_SCHEMA, ["event", "window_start"])


def log_event_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``log_events`` into five-minute counts per type and return the final table."""
    out = output_dir(spark, "log_event_counts_stream")
    _run(stream_event_counts(spark, table_path(data_dir, "log_events"), f"{out}/counts", f"{out}/checkpoint"))
    return read_event_counts(spark, f"{out}/counts")


# ---------------------------------------------------------------------- run phases

PHASE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("init_us", T.LongType()),
        T.StructField("comp_us", T.LongType()),
        T.StructField("tot_us", T.LongType()),
    ]
)


def stream_phase_timings(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Phase durations per run, corrected as marks arrive in any order.

    The earliest reading of each mark is an aggregate held in the checkpointed state;
    every run it changes is recomputed and replaces its row.
    """
    marks = stream_table(spark, source, "run_marks", max_files_per_trigger)
    times = R.mark_times(marks)

    def durations(batch: DataFrame) -> DataFrame:
        return R.phase_durations(batch).select(*PHASE_SCHEMA.fieldNames())

    return _start(times, "update", _append_deltas(table_dir, durations), checkpoint, available_now)


def read_phase_timings(spark: SparkSession, table_dir: str, runs: DataFrame) -> DataFrame:
    """Durations of the known ``runs``: each run's latest update."""
    return read_latest(spark, table_dir, PHASE_SCHEMA, ["run_id"]).join(runs.select("run_id"), "run_id", "left_semi")


def phase_timings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``run_marks`` into per-run durations and return the final table."""
    out = output_dir(spark, "phase_timings_stream")
    runs = read_table(spark, data_dir, "engine_runs")
    _run(stream_phase_timings(spark, table_path(data_dir, "run_marks"), f"{out}/timings", f"{out}/checkpoint"))
    return read_phase_timings(spark, f"{out}/timings", runs)


# ----------------------------------------------------------------------- deadlines


def stream_overdue_runs(
    spark: SparkSession,
    source: str,
    runs: DataFrame,
    table_dir: str,
    checkpoint: str,
    limit: str = "120 seconds",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Alert once for each known run that doesn't end within ``limit`` of its start.

    A run without an end is overdue when any mark is more than ``limit`` later than its start.
    Late marks correct an alert, or withdraw it.
    """
    marks = stream_table(spark, source, "run_marks", max_files_per_trigger)
    first = lambda mark: F.min(F.when(F.col("mark") == mark, F.col("ts")))
    times = marks.groupBy("run_id").agg(
        first(0).alias("started_at"), first(2).alias("ended_at"), F.max("ts").alias("latest")
    )
    handle = deadline_handler(
        table_dir, "run_id", lambda start, end, clock: F.coalesce(end, clock) > start + F.expr(f"INTERVAL {limit}"), withdrawn=True
    )
    known = runs.select("run_id", F.lit(True).alias("known"))

    def of_known_runs(batch: DataFrame, epoch: int) -> None:
        start = F.when(F.col("known"), F.col("started_at")).alias("started_at")
        handle(batch.join(known, "run_id", "left").select("run_id", start, "ended_at", "latest"), epoch)

    return _start(times, "update", of_known_runs, checkpoint, available_now)


def read_overdue_runs(spark: SparkSession, table_dir: str, runs: DataFrame) -> DataFrame:
    """The alerts that hold now, with each run's engine and host."""
    alerts = read_reports(spark, table_dir, "run_id")
    return alerts.join(runs.select("run_id", "engine", "host"), "run_id").select(
        "run_id", "engine", "host", "started_at", "ended_at"
    )


def overdue_runs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``run_marks`` and return the runs that took over two minutes, or never ended."""
    out = output_dir(spark, "overdue_runs_stream")
    runs = read_table(spark, data_dir, "engine_runs")
    _run(stream_overdue_runs(spark, table_path(data_dir, "run_marks"), runs, f"{out}/alerts", f"{out}/checkpoint"))
    return read_overdue_runs(spark, f"{out}/alerts", runs)


def stream_reply_latency(
    spark: SparkSession,
    requests: str,
    replies: str,
    table_dir: str,
    checkpoint: str,
    wait: str = "300 seconds",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Report each request once it is answered, or once ``wait`` has passed without a reply.

    Both tables are streams of events that meet in one aggregate by request, so either may arrive
    first. A reply after ``wait`` replaces the report of an unanswered request.
    """
    none = F.lit(None).cast("timestamp")
    asked = stream_table(spark, requests, "gateway_requests", max_files_per_trigger)
    answered = stream_table(spark, replies, "engine_responses", max_files_per_trigger)
    events = asked.select("request_id", F.col("received_at").alias("start"), none.alias("end")).unionByName(
        answered.select("request_id", none.alias("start"), F.col("captured_at").alias("end"))
    )
    times = events.groupBy("request_id").agg(
        F.min("start").alias("started_at"), F.min("end").alias("ended_at"), F.max(F.coalesce("start", "end")).alias("latest")
    )
    handle = deadline_handler(
        table_dir,
        "request_id",
        lambda start, end, clock: end.isNotNull() | (clock > start + F.expr(f"INTERVAL {wait}")),
        withdrawn=False,
    )
    return _start(times, "update", handle, checkpoint, available_now)


def read_reply_latency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each reported request with its reply time and latency, which are null while unanswered."""
    return read_reports(spark, table_dir, "request_id").select(
        "request_id",
        F.col("started_at").alias("received_at"),
        F.col("ended_at").alias("replied_at"),
        micros_between(F.col("started_at"), F.col("ended_at")).alias("latency_us"),
    )


def reply_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and replies, and return how long each request waited."""
    out = output_dir(spark, "reply_latency_stream")
    requests, replies = (table_path(data_dir, name) for name in ("gateway_requests", "engine_responses"))
    _run(stream_reply_latency(spark, requests, replies, f"{out}/latency", f"{out}/checkpoint"))
    return read_reply_latency(spark, f"{out}/latency")
