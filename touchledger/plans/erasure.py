"""Erase the data of deleted customer accounts from an existing warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.skew import KeySet
from touchledger.plans.build import BuildResult, build_warehouse
from touchledger.sources import files
from touchledger.sources.scratch import scratch_scope
from touchledger.sources.tables import Warehouse, read_source

# Sources with personal data that are copied into the warehouse. The originals are never modified.
COPIED_SOURCES = ("raw_web_events", "crm_device_links")

# Models in which each user's rows are independent, so they can be filtered instead of recomputed.
_USER_LEVEL_MODELS = ("session_rollup", "attribution_credit")


def copy_sources(
    spark: SparkSession, source_dir: str, target_dir: str
) -> dict[str, DataFrame]:
    """Copy the `COPIED_SOURCES` tables into the warehouse and return the copies."""
    if files.qualify_path(spark, source_dir) == files.qualify_path(spark, target_dir):
        raise ValueError(
            "The warehouse needs a folder of its own, apart from the raw tables."
        )
    warehouse = Warehouse(spark, target_dir)
    return {
        name: warehouse.store(name, read_source(spark, source_dir, name))
        for name in COPIED_SOURCES
    }


def erase_deleted_customers(
    spark: SparkSession, source_dir: str, target_dir: str, **options
) -> BuildResult:
    """Erase the customers that are no longer in `crm_customers`, and rebuild all models.

    Deletes their device links, plus the events, sessions and credit of devices linked only to
    deleted customers. `options` must match those of the original build. No previous table versions
    are retained. Links are deleted last, so retrying an interrupted run finds the same devices.
    """
    warehouse = Warehouse(spark, target_dir)
    events, links = map(warehouse.table, COPIED_SOURCES)
    links.recover()
    with scratch_scope(spark):
        customers = read_source(spark, source_dir, "crm_customers")
        linked_customers = links.read().select("customer_id").dropna().distinct()
        deleted_customers = KeySet.of(
            linked_customers.join(customers, "customer_id", "left_anti")
        )
        device_links = links.read().where(F.col("user_pseudo_id") != "")
        candidate_devices, retained_devices = (
            filter_links(device_links).select("user_pseudo_id").distinct()
            for filter_links in (deleted_customers.inside, deleted_customers.outside)
        )
        devices_to_erase = KeySet.of(candidate_devices.subtract(retained_devices))

        overrides = {"raw_web_events": events.update(devices_to_erase.outside)}
        for table in map(warehouse.table, _USER_LEVEL_MODELS):
            table.recover()
        overrides |= {
            name: devices_to_erase.outside(warehouse.table(name).read())
            for name in _USER_LEVEL_MODELS
        }
        result = build_warehouse(
            spark, source_dir, target_dir, given=overrides, **options
        )
        links.update(deleted_customers.outside)
    return result
