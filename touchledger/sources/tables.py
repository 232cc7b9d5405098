"""Parquet tables that use a manifest to detect incomplete writes.

A table is a directory of Parquet files that any engine can read. A small manifest, written after
the last file, acts as the commit marker. It also stores the schema, so empty tables stay readable.

Overwrites go to a staging directory first, so the old table stays readable while the new data is
computed and if the write fails. The table is only unavailable during the final file move.
"""

from __future__ import annotations

import json
import posixpath
import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchledger.sources import files
from touchledger.sources.scratch import scratch_path

# Temp view names are shared within a session, and each job must get back the view it registered.
_PUBLISH_LOCK = threading.Lock()


@dataclass(frozen=True)
class Table:
    """A Parquet table stored at `path`."""

    spark: SparkSession
    path: str

    @property
    def _manifest_path(self) -> str:
        return f"{self.path}/_MANIFEST.json"

    def _manifest(self) -> dict:
        return json.loads(files.read_text(self.spark, self._manifest_path))

    def is_complete(self) -> bool:
        """Return whether the manifest exists, indicating a committed write."""
        return files.exists(self.spark, self._manifest_path)

    def size(self) -> int:
        """Return the table size in bytes."""
        return files.get_total_bytes(self.spark, self.path)

    def is_built_from(self, origin: str) -> bool:
        """Return whether the table was written from `origin` and still has its recorded size."""
        if not self.is_complete():
            return False
        manifest = self._manifest()
        expected_bytes = manifest["bytes"] + files.get_total_bytes(
            self.spark, self._manifest_path
        )
        return manifest["origin"] == origin and self.size() == expected_bytes

    def schema(self) -> StructType:
        """Return the stored schema. Raise if the table is missing or incomplete."""
        if not self.is_complete():
            raise FileNotFoundError(f"There is no complete table at {self.path}")
        return StructType.fromJson(self._manifest()["schema"])

    def read(self) -> DataFrame:
        """Read the table. Raise if it is missing or incomplete."""
        return self._scan(self.schema())

    def replace(
        self, rows: DataFrame, day: str | None = None, origin: str = ""
    ) -> DataFrame:
        """Overwrite the table with `rows`, partitioned by the `day` column if given.

        `origin` identifies the inputs for `is_built_from`. Returns the stored rows.
        """
        self.recover()
        output_df = _rebalance_by_day(rows, day) if day else rows
        if self.is_complete():
            self._standby._write(output_df, day, origin)
            self._take_over()
            files.remove_owned_folder(self.spark, self._standby.path)
        else:
            self._write(output_df, day, origin)
        return self._scan(rows.schema)

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Rewrite the table using `transform`, keeping its partitioning, and return the result."""
        self.recover()
        return self.replace(transform(self.read()), self.partitioned_by())

    def partitioned_by(self) -> str | None:
        """Return the partition column, or None if the table is unpartitioned."""
        return self._manifest()["partition_by"]

    def recover(self) -> None:
        """Complete an overwrite that was interrupted after its data was fully staged."""
        if self._standby.is_complete():
            self._take_over()

    @property
    def _standby(self) -> Table:
        parent_dir, name = posixpath.split(self.path)
        return Table(self.spark, posixpath.join(parent_dir, f"_{name}.next"))

    def _write(self, rows: DataFrame, partition_by: str | None, origin: str) -> None:
        overwrite_folder(rows, self.path, partition_by)
        manifest = {
            "schema": rows.schema.jsonValue(),
            "partition_by": partition_by,
            "origin": origin,
            "bytes": self.size(),
        }
        files.create_text(self.spark, self._manifest_path, json.dumps(manifest))

    def _take_over(self) -> None:
        """Promote the completed staging table by moving its files. Every step is safe to retry."""
        staging = self._standby
        manifest = staging._manifest()
        if not manifest.get("moving"):
            empty_df = self.spark.createDataFrame(
                to_arrow_schema(staging.schema()).empty_table()
            )
            overwrite_folder(empty_df, self.path, manifest["partition_by"])
            manifest |= {"moving": True, "bytes": manifest["bytes"] + self.size()}
            files.create_text(self.spark, staging._manifest_path, json.dumps(manifest))
        for name in files.list_child_names(self.spark, staging.path):
            if not name.startswith(("_", ".")):
                files.move(self.spark, f"{staging.path}/{name}", f"{self.path}/{name}")
        files.move(self.spark, staging._manifest_path, self._manifest_path)

    def replace_days(
        self, rows: DataFrame, day: str, emptied: Iterable[date] = ()
    ) -> None:
        """Overwrite only the date partitions present in `rows`, and truncate those in `emptied`."""
        if self.partitioned_by() != day:
            raise ValueError(f"The table at {self.path} is not stored by {day}.")
        writer = _rebalance_by_day(rows, day).write.partitionBy(day).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        for value in emptied:
            rows.drop(day).limit(0).write.mode("overwrite").parquet(
                f"{self.path}/{day}={value}"
            )

    def _scan(self, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(self.path).selectExpr(*schema.names)
        )


def overwrite_folder(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Overwrite all of `path` with `rows`, regardless of the session's partition overwrite mode."""
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def compute_fingerprint(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and a hash of paths, sizes and mtimes, without opening any file."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return tuple(files_df.agg(F.count("*"), digest).first())


def _rebalance_by_day(rows: DataFrame, day: str) -> DataFrame:
    """Rebalance by `day` so small partitions yield one file and large ones span multiple tasks."""
    return rows.hint("rebalance", day)


class Warehouse:
    """A directory of named tables. `root` defaults to a scratch directory for this application."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_path(spark, "warehouse")

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, table_path(self.root, name))

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite table `name` with `rows` and return the stored rows."""
        return self.table(name).replace(rows)


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table `name` under `base_dir`."""
    return posixpath.join(base_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table `name` from a Parquet file or directory. No manifest is required."""
    return spark.read.parquet(table_path(source_dir, name))


def publish_view(name: str, rows: DataFrame) -> DataFrame:
    """Register `rows` as temp view `name` and return the view, without materializing it."""
    with _PUBLISH_LOCK:
        rows.createOrReplaceTempView(name)
        return rows.sparkSession.table(name)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
