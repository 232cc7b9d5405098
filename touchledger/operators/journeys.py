"""Journeys: the sessions that lead up to each purchase.

A purchasing session is a conversion. Its journey is every session of the same user that starts no
later than it does, including earlier conversions, ordered by start time and then by session key.
A user's journeys are therefore prefixes of one sequence, and running aggregates over that sequence
cover all of them at once. Joining each conversion to each touch is quadratic per user, so only
`build_journey_touches` does it, for the one table at that grain.

Every function reads `sessions` more than once; pass a materialized table.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.dates import DAY_MICROS
from touchledger.operators.skew import Timeline, highest, labels, lowest, total
from touchledger.sources.scratch import materialize

# Session columns required to build journeys.
JOURNEY_COLUMNS = (
    "session_key",
    "user_pseudo_id",
    "session_date",
    "session_start_ts",
    "channel",
    "has_purchase",
    "purchase_revenue_usd",
)

# Timeline marker types, in their sort order when timestamps tie.
WINDOW_START, TOUCH, CONVERSION = 0, 1, 2

# Target minimum and maximum number of journey entries produced by one join task.
MIN_ENTRIES_PER_TASK = 10_000
MAX_ENTRIES_PER_TASK = 2_000_000


def is_touch() -> Column:
    """Return a predicate that matches touch markers."""
    return F.expr(f"mark = {TOUCH}")


def is_conversion() -> Column:
    """Return a predicate that matches conversion markers."""
    return F.expr(f"mark = {CONVERSION}")


def build_touch_struct() -> Column:
    """Return the current touch as a struct that sorts in journey order; null for other markers."""
    return F.expr(
        f"IF(mark = {TOUCH}, struct(instant, session_key, session_date, channel), NULL)"
    )


def build_journey_timeline(
    sessions: DataFrame,
    owner: Sequence[str] = ("user_pseudo_id",),
    lookbacks: Sequence[int] = (),
) -> Timeline:
    """Build a timeline of markers for each `owner` key, up to its last conversion.

    Every session emits a TOUCH marker. A purchasing session also emits a CONVERSION marker, sorted
    after all touches of its journey, and a WINDOW_START marker for each window in `lookbacks`
    (in days). In addition to its session's columns, each marker has:

    * `instant`: its timestamp, in epoch microseconds;
    * `journeys`: the conversion count from this row on; for a touch, how many journeys include it;
    * `touch_count`: the running touch count; a touch's position, or a journey's length;
    * `first_touch` and `last_touch`: the earliest and the latest touch up to this row.
    """
    marker_specs = [
        (TOUCH, 0),
        (CONVERSION, 0),
        *[(WINDOW_START, days) for days in lookbacks],
    ]
    marker_exprs = [
        f"named_struct('mark', {marker}, 'lookback_days', {days}L)"
        for marker, days in marker_specs
    ]
    markers = sessions.selectExpr(
        *dict.fromkeys([*JOURNEY_COLUMNS, *owner]),
        f"inline(IF(has_purchase, array({', '.join(marker_exprs)}), array({marker_exprs[0]})))",
    ).withColumn(
        "instant",
        F.expr(f"unix_micros(session_start_ts) - lookback_days * {DAY_MICROS}"),
    )
    return (
        Timeline.of(markers, owner, ["instant", "mark", "session_key"])
        .running(journeys=total(is_conversion().cast("bigint")), backward=True)
        .where("journeys > 0")
        .running(
            touch_count=total(is_touch().cast("bigint")),
            first_touch=lowest(build_touch_struct()),
            last_touch=highest(build_touch_struct()),
        )
    )


def get_block_index(position_column: str) -> Column:
    """Return the block index of a 1-based position. Blocks grow to balance their count and size."""
    return F.expr(f"floor(sqrt({position_column} - 1) / 2)")


def join_prefixes(
    prefixes: DataFrame, length_column: str, blocks: DataFrame
) -> DataFrame:
    """Join each of the materialized `prefixes` to its user's `blocks`, up to `length_column`.

    This join can fan out a small input into a huge result, which adaptive query execution cannot
    predict. The partition count is therefore derived from the output size, and each user's blocks
    are distributed across the partitions.
    """
    entry_count = prefixes.agg(F.sum(length_column)).first()[0] or 1
    parallelism = prefixes.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(entry_count / MIN_ENTRIES_PER_TASK, 2 * parallelism)
    num_partitions = ceil(max(entry_count / MAX_ENTRIES_PER_TASK, min_partitions))
    keys = ["user_pseudo_id", "block"]
    exploded = prefixes.withColumn(
        "block", F.explode(F.sequence(F.lit(0), get_block_index(length_column)))
    )
    return exploded.repartition(num_partitions, *keys).join(
        blocks.repartition(num_partitions, *keys).hint("merge"), keys
    )


def build_journey_touches(sessions: DataFrame) -> DataFrame:
    """Return one row per conversion and touch of its journey, with position and journey length.

    Positions are computed before the join on user and block, so a long journey is written by many
    tasks and no sort is needed after the fan-out.
    """
    markers = (
        build_journey_timeline(sessions)
        .rows()
        .select(*JOURNEY_COLUMNS, "mark", "touch_count")
    )
    markers = materialize(markers, "journeys")
    touches = markers.where(is_touch()).select(
        "user_pseudo_id",
        get_block_index("touch_count").alias("block"),
        F.col("session_key").alias("touch_session_key"),
        F.col("session_date").alias("touch_date"),
        "channel",
        F.col("touch_count").alias("touch_position"),
    )
    conversions = markers.where(is_conversion()).select(
        "user_pseudo_id",
        F.col("session_key").alias("conversion_session_key"),
        "touch_count",
        F.col("purchase_revenue_usd").alias("conversion_revenue_usd"),
    )
    return (
        join_prefixes(conversions, "touch_count", touches)
        .where("touch_position <= touch_count")
        .select(
            "conversion_session_key",
            "touch_session_key",
            "user_pseudo_id",
            "touch_date",
            "channel",
            "touch_position",
            "touch_count",
            "conversion_revenue_usd",
        )
    )


def count_touches_by_channel(timeline: Timeline) -> DataFrame:
    """Return one row per non-touch marker and `channel`, with the running count of `touches`.

    A marker with no preceding touch produces one row with 0 touches.
    """
    channels = F.when(is_touch(), F.array("channel")).otherwise(F.col("seen.channel"))
    return (
        # Wrap the channel in a struct so that a null channel is not dropped from the set.
        timeline.running(seen=labels(F.when(is_touch(), F.struct("channel"))))
        .with_columns(channel=F.explode_outer(channels))
        .running(touches=total(is_touch().cast("bigint")), within=["channel"])
        .rows()
        .where(~is_touch())
        .drop("seen")
    )


def with_first_last_touch_flags(df: DataFrame) -> DataFrame:
    """Flag whether `channel` matches the first touch (`opens`) and the last touch (`closes`)."""
    return df.selectExpr(
        "*",
        "channel <=> first_touch.channel AS opens",
        "channel <=> last_touch.channel AS closes",
    )


def build_journey_channel_mix(sessions: DataFrame) -> DataFrame:
    """Return one row per conversion and channel of its journey, with all credit rule inputs."""
    return with_first_last_touch_flags(
        count_touches_by_channel(build_journey_timeline(sessions))
    ).select(
        "session_key",
        "user_pseudo_id",
        "purchase_revenue_usd",
        "touch_count",
        F.col("last_touch.channel").alias("closing_channel"),
        "channel",
        "touches",
        "opens",
        "closes",
    )
