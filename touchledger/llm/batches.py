"""Helpers for running Python functions on Arrow batches of text with bounded memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from touchledger.sources import files
from touchledger.sources.scratch import scratch_path

SLICE_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-code"


def sanitize_text(column: str = "text") -> Column:
    """Cast `column` to string, convert nulls to empty strings and replace invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 20_000
) -> Iterator[slice]:
    """Yield row slices within `max_bytes` and `max_rows`; an oversized value gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        limit = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = min(
            max(int(np.searchsorted(end_offsets, limit, "right")), start + 1),
            start + max_rows,
        )
        yield slice(start, stop)
        start = stop
    release_memory()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the byte size of `column`, using `slices`."""
    return (
        batch[rows] for batch in batches for rows in slices(batch[column], max_bytes)
    )


def release_memory() -> None:
    """Return unused memory to the OS, as reused workers otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `function` to the sanitized text column as an Arrow UDF, one slice at a time."""
    ship_package(SparkSession.active())

    def apply(texts):
        return pa.concat_arrays(
            [function(texts[rows]) for rows in slices(texts, max_bytes)]
        )

    return F.arrow_udf(apply, return_type)(sanitize_text(column))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, in case it is only installed on the driver.

    Skipped if the package runs from an archive, as `--py-files` has already distributed it.
    """
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(_ARCHIVE_NAME in name for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    # Write outside any scratch scope, because executors that start later also fetch the archive.
    path = Context().run(scratch_path, spark, _ARCHIVE_NAME) + ".zip"
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(files.qualify_path(spark, path))
