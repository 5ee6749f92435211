"""Model features of an authentication event, as integer-exact column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_of_day(event_time: str | Column = "event_time") -> Column:
    """floor(t / 3600) mod 24 with floor semantics, so t = -1 gives 23.

    pmod(t, 86400) lies in [0, 86399], so its hour is a small non-negative
    quotient and truncation equals floor.
    """
    return (F.pmod(_c(event_time), F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("bigint")


def floor_div(value: str | Column, unit: int) -> Column:
    """Integer floor division (towards minus infinity) of a bigint column.

    t - pmod(t, unit) is an exact multiple of unit, so the quotient is exact
    for every |t| below 2**53.
    """
    v = _c(value)
    return ((v - F.pmod(v, F.lit(unit))) / F.lit(unit)).cast("bigint")


def day_index(event_time: str | Column = "event_time") -> Column:
    """floor(t / 86400): the day a time falls in."""
    return floor_div(event_time, SECONDS_PER_DAY)


def hour_start(event_time: str | Column = "event_time") -> Column:
    """The first second of the hour holding t."""
    t = _c(event_time)
    return t - F.pmod(t, F.lit(SECONDS_PER_HOUR))


def machine_account(source_user: str | Column = "source_user") -> Column:
    """A machine account name ends with '$' (checked on the whole text)."""
    return _c(source_user).endswith("$")


def same_computer(
    source_computer: str | Column = "source_computer",
    destination_computer: str | Column = "destination_computer",
) -> Column:
    return _c(source_computer) == _c(destination_computer)


def auth_feature_columns(event_time: str = "event_time") -> list[Column]:
    """The seven model features, in model order, from raw columns plus parsed time."""
    return [
        F.col("authentication_type"),
        F.col("logon_type"),
        F.col("orientation"),
        F.col("success"),
        hour_of_day(event_time).alias("hour_of_day"),
        machine_account().alias("machine_account"),
        same_computer().alias("same_computer"),
    ]
