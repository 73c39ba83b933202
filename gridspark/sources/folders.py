"""Writes many small partition folders on a local or mounted file system.

Without its native library, Hadoop starts a ``chmod`` process for every folder and file it makes
there. That takes far longer than writing the rows of a small folder, so here each task writes its
files by Arrow. The layout is that of Spark's own partitioned tables, which read it as usual.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def _writer(root: str, partition_by: Sequence[str]):
    """Writes a task's sorted rows, one file for each folder. A file gets its name when it is whole.

    Its helpers are nested, so it ships to Python workers by value and needs nothing installed there.
    """

    def escape(text: str) -> str:
        return _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", text)

    def folder_name(column: str, value) -> str:
        return f"{escape(column)}={_NO_VALUE if value is None or value == '' else escape(str(value))}"

    def stretches(batch: pa.RecordBatch) -> list[tuple[int, int]]:
        """Where rows of the same folder begin and end."""
        differs = np.zeros(max(batch.num_rows - 1, 0), bool)
        for column in partition_by:
            codes = batch.column(column).dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            differs |= codes[1:] != codes[:-1]
        cuts = [0, *(np.flatnonzero(differs) + 1).tolist(), batch.num_rows]
        return [(start, end) for start, end in zip(cuts, cuts[1:]) if end > start]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name, attempt = f"part-{task.partitionId():05d}.parquet", task.taskAttemptId()
        folder, file, written = None, None, 0

        def finish():
            file.close()
            os.replace(f"{folder}/.{name}-{attempt}", f"{folder}/{name}")

        for batch in batches:
            content = batch.drop_columns(list(partition_by))
            for start, end in stretches(batch):
                here = "/".join([root, *(folder_name(c, batch.column(c)[start].as_py()) for c in partition_by)])
                if here != folder:
                    if file:
                        finish()
                    os.makedirs(here, exist_ok=True)
                    folder, file = here, pq.ParquetWriter(f"{here}/.{name}-{attempt}", content.schema)
                    written += 1
                file.write_batch(content.slice(start, end - start))
        if file:
            finish()
        yield pa.RecordBatch.from_pydict({"files": [written]})

    return rows


def write_folders(df: DataFrame, root: str, partition_by: Sequence[str]) -> None:
    """Write ``df``, whose tasks hold their rows sorted by ``partition_by``, below the new local folder ``root``.

    A repeated task replaces its own files, and ``_SUCCESS`` marks the finished table.
    """
    os.makedirs(root)
    df.mapInArrow(_writer(root, partition_by), "files bigint").groupBy().sum("files").collect()
    with open(f"{root}/_SUCCESS", "x"):
        pass
