"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results that are read more than once are written there as Parquet. Unlike caching, this survives
executor loss, allows column pruning downstream, and gives the optimizer size statistics for
choosing a join strategy. Only directories created by this module are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from touchledger.sources import files

_RUN_NAME = f"touchledger-{uuid.uuid4().hex}"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()


def _get_run_dir(spark: SparkSession) -> str:
    run_dir = f"{get_checkpoint_dir(spark).rstrip('/')}/{_RUN_NAME}"
    fs, hadoop_path = files.get_filesystem_and_path(spark, run_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return run_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the `scratch_scope` or application exits."""
    return f"{_scope.get() or _get_run_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Intended for streams and long-running sessions."""
    scope_dir = scratch_path(spark, "step")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        files.remove_owned_folder(spark, scope_dir)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to scratch Parquet files and return a DataFrame that reads them."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
