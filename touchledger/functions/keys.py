"""Surrogate keys for sessions, credit rows and channels, each derived from its own row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrogate key of the dimension row for the null channel.
NULL_CHANNEL_KEY = "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def session_key() -> Column:
    """Concatenate user ID and session ID, because session IDs are not unique across users."""
    return F.concat("user_pseudo_id", F.lit("-"), F.col("ga_session_id").cast("string"))


def credit_key() -> Column:
    """Build a composite key from the conversion session, attribution model and touch session."""
    return F.concat_ws(
        "|", "conversion_session_key", "attribution_model", "touch_session_key"
    )


def channel_key(column: str) -> Column:
    """Return a fact row's channel foreign key, or null if the channel is null.

    The key is a hash of the name, so fact tables can derive it without joining the dimension.
    """
    return F.md5(column)


def dimension_channel_key(column: str) -> Column:
    """Return the channel dimension's primary key, using `NULL_CHANNEL_KEY` for a null name."""
    return F.coalesce(channel_key(column), F.lit(NULL_CHANNEL_KEY))
