"""Read from and publish to catalog databases, so that other jobs can query the models by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.cleaning import build_view_definitions
from touchledger.plans.build import build_warehouse
from touchledger.plans.models import MODELS, SOURCES
from touchledger.relational import union_by_name
from touchledger.sources import files
from touchledger.sources.tables import table_path
from touchledger.vocabulary import DEFAULT_CHANNEL_TYPES, ChannelTypes


def create_database(
    spark: SparkSession, database: str, path: str | None = None
) -> None:
    """Create a database if it does not exist, at `path` or the catalog's default location."""
    location_clause = f"LOCATION {files.qualify_path(spark, path)!r}" if path else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
    )


def register_sources(spark: SparkSession, source_dir: str, database: str) -> None:
    """Register the two raw tables in `source_dir` as external tables in `database`."""
    create_database(spark, database)
    for name in SOURCES:
        _register_table(
            spark, _quote_identifier(database, name), table_path(source_dir, name)
        )


def publish(
    spark: SparkSession,
    source_database: str,
    target_database: str,
    channel_types: ChannelTypes = DEFAULT_CHANNEL_TYPES,
) -> None:
    """Build the twelve models from the raw tables of one database, and publish them in another.

    The two staging models become permanent views. The ten tables are written to the target
    database's location and keep serving the old rows until the new ones are written. Other tables
    are left unchanged.
    """
    create_database(spark, target_database)
    sources = {name: _quote_identifier(source_database, name) for name in SOURCES}
    raw_tables = {name: spark.table(table) for name, table in sources.items()}
    target_dir = spark.catalog.getDatabase(
        _quote_identifier(target_database)
    ).locationUri
    build_warehouse(
        spark, None, target_dir, given=raw_tables, channel_types=channel_types
    )
    views = build_view_definitions(*sources.values())
    for name in MODELS:
        if name in views:
            spark.sql(
                f"CREATE OR REPLACE VIEW {_quote_identifier(target_database, name)} AS {views[name]}"
            )
        else:
            _register_table(
                spark,
                _quote_identifier(target_database, name),
                table_path(target_dir, name),
            )


def profile_published_columns(spark: SparkSession, database: str) -> DataFrame:
    """Return the metadata, row count and null count of each model column published in `database`."""

    def profile_model(model: str) -> DataFrame:
        df = spark.table(_quote_identifier(database, model))
        is_view = (
            spark.catalog.getTable(_quote_identifier(database, model)).tableType
            == "VIEW"
        )
        column_profiles = [
            F.struct(
                F.lit(model).alias("model"),
                F.lit(name).alias("column_name"),
                F.lit("view" if is_view else "table").alias("stored_as"),
                F.lit(position).cast("bigint").alias("column_position"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(name)).alias("null_count"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, 1)
        ]
        return df.agg(F.array(*column_profiles).alias("columns")).select(
            F.inline("columns")
        )

    return union_by_name(*map(profile_model, MODELS))


def _register_table(spark: SparkSession, table: str, path: str) -> None:
    """Register `table` as an external table over the Parquet files at `path`."""
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType == "MANAGED"
    ):
        raise ValueError(
            f"{table} is a managed table. Taking its name would delete its files."
        )
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, files.qualify_path(spark, path), "parquet")


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
