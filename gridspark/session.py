"""Session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder on a cluster: intermediate checkpoints and written
tables go below the folder named by ``spark.checkpoint.dir`` (or ``gridspark.output.dir``
for tables). Only a ``local[...]`` master without either setting gets a fresh temporary
folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "gridspark.output.dir"
DROP_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FIRST_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MERGED_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SCAN_TASKS_CONF = "spark.sql.files.minPartitionNum"

# Rows that one task should hold at most. A row takes about 400 bytes in an aggregate.
ROWS_PER_TASK = 500_000
# Bytes that so many rows take at least in a shuffle, where positions are stored compressed.
MERGED_BYTES = 4 * 1024 * 1024


def build_session(
    master: str = "local[*]",
    app_name: str = "gridspark",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time, adaptive execution with skew splitting, no UI, and the RocksDB
    state store, so large streaming state (seen ids, open windows) lives on local disk
    instead of the executor heap.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session, set from the session's settings.

    Reads ``spark.checkpoint.dir``; when nothing is set and the master is local, a fresh
    temporary folder is used. On a cluster an unset folder is an error, because a local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridspark-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return sc.getCheckpointDir()


def _output_base(spark: SparkSession) -> str:
    """Where tables go: the configured folders themselves, so that a later session finds them.

    Only when neither is set, as under a local master, do tables share the session's own
    checkpoint folder.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
        base = shared.rstrip("/") + "/tables"
    return base.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for the tables one run of job ``name`` writes.

    ``gridspark.output.dir`` wins when set; otherwise the folder sits below the
    checkpoint root. Every call returns a folder no earlier run has used.
    """
    return f"{_output_base(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_home(spark: SparkSession, name: str, data_dir: str) -> str:
    """The lasting folder of table ``name`` kept for the data in ``data_dir``.

    Upserted and replaced tables live here across runs; each data folder has its own, so
    tables built from different data never mix.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{_output_base(spark)}/{name}-{digest}"


def shuffle_tasks(spark: SparkSession) -> int:
    """How many tasks the session's shuffles start with."""
    return max(int(spark.conf.get(name, None) or 0) for name in ("spark.sql.shuffle.partitions", FIRST_PARTITIONS_CONF))


def fit_shuffles(df: DataFrame) -> DataFrame:
    """Let the session's scans and shuffles start with enough partitions for the rows of ``df``, and return it.

    With a fixed number of partitions, each task's memory would grow with the tables. The number only
    ever rises. Adaptive execution still merges small partitions, but no longer up to 64 MB, since
    these would hold millions of positions. Nor do tasks read 128 MB of files at once, since they
    aggregate what they read before the shuffle.
    """
    spark = df.sparkSession
    needed = -(-df.count() // ROWS_PER_TASK)
    if needed > shuffle_tasks(spark):
        spark.conf.set(FIRST_PARTITIONS_CONF, str(needed))
    if needed > int(spark.conf.get(SCAN_TASKS_CONF, None) or spark.sparkContext.defaultParallelism):
        spark.conf.set(SCAN_TASKS_CONF, str(needed))
    merged = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(MERGED_SIZE_CONF))
    if needed > 1 and merged > MERGED_BYTES:
        spark.conf.set(MERGED_SIZE_CONF, str(MERGED_BYTES))
    return df


def materialize(df):
    """Compute ``df`` once into a Parquet table below the checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, but runs the plan a single time
    (an eager ``Dataset.checkpoint`` evaluates it twice: once to count, once to save) and
    stores it compressed and columnar. The table survives the loss of any executor.

    The write's shuffle files are dropped as soon as it ends, since later steps read the
    table; otherwise a job of many steps would hold those of all its steps on disk.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/materialized/{uuid.uuid4().hex}"
    before = spark.conf.get(DROP_SHUFFLES_CONF, "false")
    spark.conf.set(DROP_SHUFFLES_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES_CONF, before)
    return spark.read.schema(df.schema).parquet(path)
