"""Merge-on-read upserts on plain Parquet: a snapshot plus change segments for later versions.

Late-arriving data is sparse but spans the full date range, so rewriting the affected partitions
would rewrite the whole table for every batch. Instead, an upsert writes only the changed rows,
and reads merge them with a union and an anti-join.

Data files are immutable. Every write creates a new segment directory and then atomically replaces
the manifest of live segments, so readers always see a complete table and a failed write has no
effect.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchledger.relational import null_safe_join, union_by_name
from touchledger.sources import files
from touchledger.sources.buckets import read_buckets, write_buckets
from touchledger.sources.tables import overwrite_folder

# Compaction is due after this many versions, once their changes reach half the snapshot size. The
# table then has to grow by half between rewrites, which keeps the total rewrite cost linear.
VERSIONS_BEFORE_COMPACTION = 20

# Number of change segments with similar version counts to merge into one. This keeps the number of
# segments opened per read logarithmic in the number of versions.
FOLDERS_PER_MERGE = 4

# Changes with at least this many rows are bucketed like a snapshot. Smaller ones are cheaper to
# shuffle on read than to store as one file per bucket.
ROWS_WORTH_BUCKETS = 100_000

# The bucket count doubles until each has at most this many rows, so a task can sort it in memory.
ROWS_PER_BUCKET = 250_000

# Retain superseded segments for in-flight readers. Only segments written by this run are deleted.
KEEP_SUPERSEDED_SECONDS = 3600
_owned_folders: dict[str, float] = {}

# The partition of a change segment that holds its updates and deletes.
TOMBSTONE_PARTITION = "is_insert=false"


class _Segment(NamedTuple):
    """A directory holding versions `first` to `last`, with partition subdirectories `parts`."""

    name: str
    first: int
    last: int
    size: int
    schema: dict
    parts: Sequence[str] = ()
    buckets: int = 0


class _Manifest(NamedTuple):
    """The live segments. Changes may predate the snapshot so downstream tables can catch up."""

    snapshot: _Segment
    changes: list[_Segment]

    @property
    def unfolded(self) -> list[_Segment]:
        return [
            segment for segment in self.changes if segment.first > self.snapshot.last
        ]

    @property
    def version(self) -> int:
        return max(segment.last for segment in (self.snapshot, *self.changes))


class KeyedTable:
    """A versioned table at `path` with one row per `key`, compared with null-safe equality.

    Files are sorted by the `day` column to enable data skipping. `cluster` lists SQL expressions
    over the key that are used to bucket snapshots and large changes, so these need no shuffle when
    joined to an incoming batch or later changes. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        day: str,
        cluster: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = tuple(key)
        self.day, self.cluster = day, tuple(cluster)
        self._opened: dict[str, DataFrame] = {}

    @property
    def version(self) -> int | None:
        """The latest committed version, or None before the first write."""
        return self._manifest().version if self._exists() else None

    def read(self) -> DataFrame:
        """Return the current rows. Filters on the result are pushed down to the file scans."""
        return self._current(lambda layer: layer)

    def in_clusters_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose clustering key appears in `lookup_df`."""
        aliases = [f"_wanted_{index}" for index in range(len(self.cluster))]
        clusters = lookup_df.select(self._cluster_hash(), *map(F.expr, self.cluster))
        clusters = clusters.toDF("_wanted", *aliases).distinct().hint("shuffle_hash")
        conditions = [
            f"({expr}) <=> {alias}"
            for expr, alias in zip(self.cluster, aliases, strict=True)
        ]
        return self._current(
            lambda layer: layer.join(
                clusters, _build_cluster_join_condition("_wanted", *conditions), "semi"
            )
        )

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in `lookup_df`."""
        if self.cluster:
            clusters = (
                lookup_df.select(self._cluster_hash()).distinct().hint("shuffle_hash")
            )
            candidates = self._current(
                lambda layer: layer.join(clusters, "_cluster", "semi")
            )
        else:
            candidates = self.read()
        return null_safe_join(candidates, lookup_df.select(*self.key), self.key, "semi")

    def has_changes_since(self, version: int) -> bool:
        """Return whether the change log goes back to `version`. Expiry and rebuilds truncate it."""
        return any(segment.first <= version + 1 for segment in self._manifest().changes)

    def changes(self, since: int) -> DataFrame:
        """Return all changes after version `since`, each with its `version`."""
        segments = [
            segment for segment in self._manifest().changes if segment.last > since
        ]
        if not segments:
            raise ValueError(f"The table at {self.path} has no version after {since}.")
        return self._scan(segments).where(F.col("version") > since)

    def is_worth_buckets(self, expected_rows: int) -> bool:
        """Return whether a change set of `expected_rows` rows should be bucketed."""
        return bool(self.cluster) and expected_rows >= ROWS_WORTH_BUCKETS

    def arrange(self, rows: DataFrame, expected_rows: int) -> DataFrame:
        """Repartition `rows` by bucket before a write, if they meet the bucketing threshold.

        Repartitioning adds the `_cluster` column, which tells a write with the same
        `expected_rows` that no further shuffle is needed.
        """
        return (
            self._deal(rows, expected_rows)
            if self.is_worth_buckets(expected_rows)
            else rows
        )

    def write_snapshot(
        self, rows: DataFrame, version: int | None = None, expected_rows: int = 0
    ) -> None:
        """Overwrite the table with `rows` at `version`, which defaults to the next version."""
        if version is None:
            version = self.version + 1 if self._exists() else 0
        self._switch(_Manifest(self._store_snapshot(rows, version, expected_rows), []))

    def write_changes(
        self, changes: DataFrame, version: int, expected_rows: int = 0
    ) -> None:
        """Commit `changes`, in the format produced by `touchledger.operators.changes`, as `version`.

        `expected_rows` is an estimated row count that affects only the file layout.
        """
        manifest = self._manifest()
        versioned_df = changes.withColumn("version", F.lit(version).cast("bigint"))
        new_segment = self._store_changes(
            versioned_df, manifest.version + 1, version, expected_rows
        )
        manifest.changes.append(new_segment)
        self._switch(manifest)
        while segments := _select_segments_to_compact(manifest.unfolded):
            combined_df = self._scan(segments)
            row_count = combined_df.count() if self.cluster else 0
            output_df = (
                combined_df
                if self.is_worth_buckets(row_count)
                else combined_df.hint("rebalance")
            )
            merged_segment = self._store_changes(
                output_df, segments[0].first, version, row_count
            )
            manifest.changes[-len(segments) :] = [merged_segment]
            self._switch(manifest)

    def is_due_for_compaction(self) -> bool:
        """Return whether enough changes have accumulated to justify writing a new snapshot."""
        if not self._exists():
            return False
        manifest = self._manifest()
        has_enough_versions = (
            manifest.version - manifest.snapshot.last >= VERSIONS_BEFORE_COMPACTION
        )
        return (
            has_enough_versions
            and 2 * sum(segment.size for segment in manifest.unfolded)
            >= manifest.snapshot.size
        )

    def compact(self) -> None:
        """Merge the changes into a new snapshot, so that reads are a plain scan again.

        The compacted changes stay in the change log until the next compaction.
        """
        if self._exists() and (segments := self._manifest().unfolded):
            self._switch(
                _Manifest(
                    self._store_snapshot(self.read(), segments[-1].last), segments
                )
            )

    def _current(self, filter_layer: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply `filter_layer` to each layer and union the rows not superseded by later versions."""
        manifest = self._manifest()
        layers = [filter_layer(layer) for layer in self._layers(manifest)]
        if any(TOMBSTONE_PARTITION in segment.parts for segment in manifest.unfolded):
            tombstones = self._scan(manifest.unfolded, inserts=False)
            tombstones = tombstones.selectExpr(*self.key, "version AS ended")
            layers = [self._without(layer, tombstones) for layer in layers]
        columns = layers[0].drop("_cluster", "_written").columns
        return union_by_name(*[layer.select(columns) for layer in layers])

    def _layers(self, manifest: _Manifest) -> list[DataFrame]:
        """Return the snapshot, each bucketed change segment, and the combined unbucketed changes.

        Each row carries its version in `_written`. Layers are joined separately because a union
        would lose their bucketing.
        """
        change_layers = [
            self._open(segment) for segment in manifest.unfolded if segment.buckets
        ]
        if unbucketed := [
            segment for segment in manifest.unfolded if not segment.buckets
        ]:
            df = self._scan(unbucketed)
            change_layers.append(
                df.select("*", self._cluster_hash()) if self.cluster else df
            )
        upsert_layers = [df.where("change_type != 'deleted'") for df in change_layers]
        snapshot = self._open(manifest.snapshot)
        return [
            snapshot.withColumn("_written", F.lit(manifest.snapshot.last)),
            *[df.withColumn("_written", F.col("version")) for df in upsert_layers],
        ]

    def _without(self, layer: DataFrame, tombstones: DataFrame) -> DataFrame:
        is_superseded = "_written < ended"
        if not self.cluster:
            return null_safe_join(
                layer, tombstones, self.key, "anti", only_if=is_superseded
            )
        aliases = [f"_ended_{column}" for column in ("_cluster", *self.key)]
        hashed_tombstones = tombstones.select(
            self._cluster_hash(), *self.key, "ended"
        ).toDF(*aliases, "ended")
        key_conditions = [f"{column} <=> _ended_{column}" for column in self.key]
        join_condition = _build_cluster_join_condition(
            "_ended__cluster", is_superseded, *key_conditions
        )
        return layer.join(
            hashed_tombstones.hint("shuffle_hash"), join_condition, "anti"
        )

    def _cluster_hash(self) -> Column:
        return F.expr(f"xxhash64({', '.join(self.cluster)}) AS _cluster")

    def _open(self, segment: _Segment) -> DataFrame:
        if segment.name not in self._opened:
            path = self._locate(segment.name)
            schema = StructType.fromJson(segment.schema)
            if segment.buckets and "_cluster" not in schema.names:
                schema.add("_cluster", "long")
            self._opened[segment.name] = (
                read_buckets(self.spark, path, schema, "_cluster", segment.buckets)
                if segment.buckets
                else self.spark.read.schema(schema).parquet(path)
            )
        return self._opened[segment.name]

    def _scan(self, segments: Sequence[_Segment], inserts: bool = True) -> DataFrame:
        """Read the rows of the given change segments.

        Updates and deletes are partitioned separately from the far more frequent inserts, so they
        can be read on their own with `inserts=False`.
        """
        paths = [
            f"{self.path}/{segment.name}/{partition}"
            for segment in segments
            for partition in segment.parts
            if inserts or partition == TOMBSTONE_PARTITION
        ]
        reader = self.spark.read.schema(StructType.fromJson(segments[-1].schema))
        if not paths:
            return (
                reader.parquet(f"{self.path}/{segments[0].name}")
                .drop("is_insert")
                .limit(0)
            )
        return reader.parquet(*paths)

    def _store_snapshot(
        self, rows: DataFrame, version: int, expected_rows: int = 0
    ) -> _Segment:
        name, num_buckets = f"snapshot-{version:08d}", 0
        if self.cluster:
            rows = self._deal(rows, expected_rows)
            num_buckets = self._buckets_for(expected_rows)
            write_buckets(rows, self._locate(name), "_cluster", num_buckets, self.day)
        else:
            overwrite_folder(rows.sortWithinPartitions(self.day), self._locate(name))
        return self._written(name, version, version, rows.schema)._replace(
            buckets=num_buckets
        )

    def _store_changes(
        self, changes: DataFrame, first: int, last: int, rows: int
    ) -> _Segment:
        name = f"changes-{first:08d}-{last:08d}"
        num_buckets = 0
        flagged_df = changes.withColumn("is_insert", F.col("change_type") == "inserted")
        if self.is_worth_buckets(rows):
            bucketed_df = self._deal(flagged_df, rows)
            num_buckets = self._buckets_for(rows)
            write_buckets(
                bucketed_df,
                self._locate(name),
                "_cluster",
                num_buckets,
                self.day,
                "is_insert",
            )
        else:
            sorted_df = flagged_df.sortWithinPartitions("is_insert", self.day)
            overwrite_folder(sorted_df, self._locate(name), "is_insert")
        partitions = [
            entry
            for entry in files.list_child_names(self.spark, self._locate(name))
            if "=" in entry
        ]
        segment = self._written(name, first, last, changes.drop("_cluster").schema)
        return segment._replace(parts=partitions, buckets=num_buckets)

    def _deal(self, rows: DataFrame, expected_rows: int) -> DataFrame:
        if "_cluster" in rows.columns:
            return rows
        hashed_df = rows.select("*", self._cluster_hash())
        return hashed_df.repartition(self._buckets_for(expected_rows), "_cluster")

    def _buckets_for(self, rows: int) -> int:
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        while num_buckets * ROWS_PER_BUCKET < rows:
            num_buckets *= 2
        return num_buckets

    def _written(
        self, name: str, first: int, last: int, schema: StructType
    ) -> _Segment:
        path = f"{self.path}/{name}"
        _owned_folders[path] = float("inf")
        return _Segment(
            name,
            first,
            last,
            files.get_total_bytes(self.spark, path),
            schema.jsonValue(),
        )

    def _locate(self, name: str) -> str:
        return files.qualify_path(self.spark, f"{self.path}/{name}")

    def _exists(self) -> bool:
        return files.exists(self.spark, f"{self.path}/_VERSIONS.json")

    def _manifest(self) -> _Manifest:
        if not self._exists():
            raise FileNotFoundError(f"There is no complete table at {self.path}")
        snapshot, changes = json.loads(
            files.read_text(self.spark, f"{self.path}/_VERSIONS.json")
        )
        return _Manifest(
            _Segment(*snapshot), [_Segment(*segment) for segment in changes]
        )

    def _switch(self, manifest: _Manifest) -> None:
        """Commit `manifest` and delete this run's superseded segments that are past retention."""
        files.create_text(
            self.spark, f"{self.path}/_VERSIONS.json", json.dumps(manifest)
        )
        live_paths = {
            f"{self.path}/{segment.name}"
            for segment in (manifest.snapshot, *manifest.changes)
        }
        self._opened = {
            name: df
            for name, df in self._opened.items()
            if f"{self.path}/{name}" in live_paths
        }
        now = time.monotonic()
        for path in list(_owned_folders):
            if path.startswith(f"{self.path}/") and path not in live_paths:
                _owned_folders[path] = min(
                    _owned_folders[path], now + KEEP_SUPERSEDED_SECONDS
                )
                if _owned_folders[path] <= now:
                    files.remove_owned_folder(self.spark, path)
                    del _owned_folders[path]


def _build_cluster_join_condition(other_hash: str, *conditions: str) -> Column:
    """Build a join condition: `_cluster` equals the `other_hash` column and `conditions` hold."""
    # `least` stops Spark from using the conditions as join keys, so it joins on the bucket column.
    return F.expr(f"_cluster = {other_hash} AND least(true, {', '.join(conditions)})")


def _select_segments_to_compact(segments: list[_Segment]) -> list[_Segment]:
    """Return the latest `FOLDERS_PER_MERGE` segments if they are due to merge, else an empty list.

    They are due when the oldest of them spans no more versions than the others combined.
    """
    candidates = segments[-FOLDERS_PER_MERGE:]
    spans = [segment.last - segment.first + 1 for segment in candidates]
    return (
        candidates
        if len(candidates) == FOLDERS_PER_MERGE and spans[0] <= sum(spans[1:])
        else []
    )
