"""Reclassify channels in an existing warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.values import channel_type
from touchledger.operators.metrics import query_metrics
from touchledger.sources.tables import Warehouse

# The only models with a `channel_type` column.
CHANNEL_TYPE_MODELS = ("dim_channel", "marketing_performance")


def apply_channel_types(
    warehouse: Warehouse, mapping: Mapping[str, str]
) -> list[DataFrame]:
    """Update the dimension and report tables with the types in `mapping`, and return both.

    The mapping replaces all existing types, so unlisted channels become Unmapped. The result matches
    a full build with this mapping. The update is idempotent, so an interrupted run can be retried.
    """
    new_type = channel_type("channel_name", mapping)
    return [
        warehouse.table(name).update(lambda df: df.withColumn("channel_type", new_type))
        for name in CHANNEL_TYPE_MODELS
    ]


def summarize_remapping(
    old_channels: DataFrame, new_channels: DataFrame, report: DataFrame
) -> DataFrame:
    """Return each channel's old and new type, changed report row count and new type's metrics."""
    old_types = old_channels.selectExpr("channel_key", "channel_type AS old_type")
    report_row_counts = report.groupBy("channel_key").count()
    type_metrics = query_metrics(
        report, ["total_spend", "roas_last_touch"], ["channel_type"]
    )
    return (
        new_channels.join(old_types, "channel_key")
        .join(report_row_counts, "channel_key", "left")
        .join(type_metrics, "channel_type", "left")
        .select(
            "channel_key",
            "channel_name",
            "old_type",
            F.col("channel_type").alias("new_type"),
            F.expr(
                "IF(old_type = channel_type, 0, coalesce(count, 0)) AS changed_report_rows"
            ),
            F.col("total_spend").alias("type_total_spend"),
            F.col("roas_last_touch").alias("type_roas_last_touch"),
        )
    )
