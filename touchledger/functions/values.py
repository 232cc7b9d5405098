"""Expressions for extracting and cleaning values from the raw feeds.

The staging cleanup functions take and return SQL strings so they can also define catalog views.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.vocabulary import CHANNEL_TYPES, CURRENCY, ChannelTypes


def event_param(key: str, field: str) -> str:
    """Return SQL for `field` of the first `event_params` entry matching `key`, or null if absent.

    A positional lookup avoids a lambda, so it remains eligible for codegen. Selecting the field
    before indexing the array lets the scan prune the other nested fields.
    """
    return f"get(event_params.value.{field}, int(array_position(event_params.key, {key!r})) - 1)"


def is_purchase() -> Column:
    """Return whether the event is a purchase. The event name must match exactly."""
    return F.expr("event_name = 'purchase'")


def blank_to_null(text: str) -> str:
    """Return SQL that replaces empty strings with null. Whitespace-only strings are preserved."""
    return f"nullif({text}, '')"


def negative_to_null(amount: str) -> str:
    """Return SQL that replaces negative amounts with null. Zero is valid and is preserved."""
    return f"IF({amount} >= 0, {amount}, NULL)"


def normalize_currency_label(label: str) -> str:
    """Return SQL that replaces any non-null currency label with `CURRENCY`.

    Only the labels can be wrong in the source data, so amounts need no conversion.
    """
    return f"IF({label} IS NULL, NULL, {CURRENCY!r})"


def validate_channel_types(mapping: ChannelTypes) -> None:
    """Raise ValueError if any channel maps to a type other than Paid or Unpaid."""
    for channel, type_name in mapping.items():
        if type_name not in CHANNEL_TYPES:
            raise ValueError(
                f"{channel!r} must be {' or '.join(CHANNEL_TYPES)}, not {type_name!r}."
            )


def channel_type(column: str, mapping: ChannelTypes) -> Column:
    """Look up the channel type by exact name, defaulting to Unmapped for unknown or null names."""
    validate_channel_types(mapping)
    type_map = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.coalesce(
        type_map.cast("map<string, string>")[F.col(column)], F.lit("Unmapped")
    )


def exceeds_tolerance(left: Column, right: Column, tolerance: float) -> Column:
    """Return whether two amounts differ by more than `tolerance`; false if either is null."""
    return F.coalesce(F.abs(left - right) > tolerance, F.lit(False))
