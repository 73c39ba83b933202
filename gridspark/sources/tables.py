"""Declared schemas of the service's tables, and batch and stream readers for them.

Every table is read with its declared schema, never inferred, so a file with a drifted
schema fails loudly instead of silently changing a query's types. Columns the caller does
not use are pruned by Catalyst down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "grids": _schema(
        ("grid_id", _S), ("owner", _S), ("rows", _L), ("cols", _L), ("rule", _S),
        ("created_at", _TS), ("description", _S),
    ),
    "cell_records": _schema(
        ("record_id", _L), ("grid_id", _S), ("i", _L), ("j", _L), ("w", _L),
        ("observed_at", _TS), ("ingested_at", _TS), ("source", _S),
    ),
    "cell_edits": _schema(
        ("edit_id", _L), ("grid_id", _S), ("i", _L), ("j", _L), ("state", _I),
        ("edited_at", _TS), ("editor", _S),
    ),
    "gateway_requests": _schema(
        ("request_id", _L), ("received_at", _TS), ("logged_at", _TS), ("endpoint", _S),
        ("client", _S), ("gateway_host", _S), ("line", _S),
    ),
    "engine_runs": _schema(
        ("run_id", _L), ("request_id", _L), ("engine", _S), ("p", _I), ("side", _L),
        ("host", _S), ("submitted_at", _TS),
    ),
    "run_marks": _schema(("run_id", _L), ("mark", _I), ("ts", _TS), ("host", _S)),
    "engine_responses": _schema(
        ("response_id", _L), ("request_id", _L), ("captured_at", _TS), ("report", _S),
    ),
    "log_events": _schema(
        ("event_id", _L), ("ts", _TS), ("event", _S), ("data", _S), ("host", _S),
    ),
    "rule_presets": _schema(
        ("rule", _S), ("fill", T.ArrayType(_I)), ("keep", T.ArrayType(_I)), ("note", _S),
    ),
}


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives below a data folder: one Parquet file or folder each."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the data folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a stream of the Parquet files at ``path`` (a file or folder).

    Files are taken oldest first, so rows arrive in file order; ``max_files_per_trigger``
    spreads a folder of files over several micro-batches. A single file is streamed from
    its folder with a file-name filter, since a file stream source watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    folder = hadoop_path.getParent().toString()
    return reader.option("pathGlobFilter", hadoop_path.getName()).parquet(folder)
