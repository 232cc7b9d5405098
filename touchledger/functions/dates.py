"""Dates and instants. Nothing here depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MICROS = 1_000_000
HOUR_MICROS = 3_600 * SECOND_MICROS
DAY_MICROS = 24 * HOUR_MICROS

GRAINS = ("day", "week", "month", "quarter", "year")


def try_parse_compact_date(value: str) -> str:
    """SQL for the date that a text or number writes as YYYYMMDD; null if it is no real date."""
    text = f"string({value})"
    is_digits = f"length({text}) = 8 AND {text} RLIKE '^(?!0000)[0-9]{{8}}'"
    dashed = f"concat_ws('-', left({text}, 4), substr({text}, 5, 2), right({text}, 2))"
    return f"IF({is_digits}, try_cast({dashed} AS DATE), NULL)"


def parse_compact_date(value: str) -> str:
    """Like `try_compact_date`, but an impossible date fails the job."""
    complaint = f"raise_error(concat('Not a YYYYMMDD date: ', {value}))"
    return f"coalesce({try_parse_compact_date(value)}, IF({value} IS NULL, NULL, {complaint}))"


def count_whole_periods(micros: Column, length: int) -> Column:
    """`micros / length`, floored, in integer arithmetic."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(length)), F.lit(length))


def utc_day(micros: Column) -> Column:
    """The UTC date of an instant given in epoch microseconds."""
    return F.date_from_unix_date(count_whole_periods(micros, DAY_MICROS).cast("int"))


def utc_hour_start(micros: Column) -> Column:
    """The first instant of the UTC hour of an instant given in epoch microseconds."""
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def clock_hour(instant: str, time_zone: Column) -> Column:
    """The hour, 0 to 23, that clocks in `time_zone` show at an instant."""
    shifted = F.unix_micros(F.from_utc_timestamp(instant, time_zone))
    return F.pmod(count_whole_periods(shifted, HOUR_MICROS), F.lit(24))


def duration_seconds(start: str, end: str) -> Column:
    """Whole seconds between two timestamps."""
    return count_whole_periods(F.unix_micros(end) - F.unix_micros(start), SECOND_MICROS)


def period_start(day: str, grain: str) -> Column:
    """The first day of the period that holds `day`. Weeks start on Monday."""
    return F.col(day) if grain == "day" else F.trunc(day, grain)


def calendar_parts(day: str) -> dict[str, Column]:
    """The attributes of a calendar day, by column name. Monday is weekday 1."""
    weekday = (F.weekday(day) + 1).cast("bigint")
    return {
        "year_number": F.year(day).cast("bigint"),
        "month_number": F.month(day).cast("bigint"),
        "month_name": F.date_format(day, "MMMM"),
        "day_of_week_number": weekday,
        "day_of_week_name": F.date_format(day, "EEEE"),
        "week_start_date": period_start(day, "week"),
        "is_weekend": weekday >= 6,
    }
