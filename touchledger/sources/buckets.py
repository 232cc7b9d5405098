"""Bucketed Parquet directories, which can be joined on their bucket column without a shuffle.

Spark gets bucketing metadata only from the catalog, so a directory is registered as an external
table just long enough to write it or plan a read. Dropping the table does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_buckets(
    rows: DataFrame,
    path: str,
    column: str,
    buckets: int,
    order: str,
    partition_by: str | None = None,
) -> None:
    """Overwrite `path` with `rows`, writing one file per bucket, sorted by `order`.

    Call `repartition(buckets, column)` on the input first, or every task writes to every bucket.
    With `partition_by`, each partition directory gets its own set of bucket files.
    """
    writer = rows.write.bucketBy(buckets, column).sortBy(order)
    with _temporary_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", "overwrite", partition_by, path=path)


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, column: str, buckets: int
) -> DataFrame:
    """Read the data that `write_buckets` wrote to `path`, excluding any `partition_by` column."""
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            "OPTIONS (recursiveFileLookup true) "
            f"CLUSTERED BY ({column}) INTO {buckets} BUCKETS LOCATION {path!r}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.touchledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
