"""Data-quality gates: row acceptance, quarantine reasons and one-pass counters.

Raw authentication rows are accepted when no field is missing and ``time`` is
a trimmed optional sign plus decimal digits.  Rejected rows are never
silently dropped: they carry a reason (``missing_field`` takes precedence
over ``bad_time``) and the list of missing columns, so they can be written to
a quarantine table.  All counters of a gate are computed in a single
aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redscope.functions.hashing import content_key
from redscope.functions.missing import integer_time, is_missing
from redscope.schemas import AUTH_COLUMNS, REDTEAM_COLUMNS

MISSING_FIELD = "missing_field"
BAD_TIME = "bad_time"


def missing_column_list(cols: list[str]) -> Column:
    """Names of the missing columns of a row, in schema order."""
    return F.filter(
        F.array(*[F.when(is_missing(c), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )


def with_auth_quality(raw: DataFrame) -> DataFrame:
    """Add ``event_time`` (parsed, or null), ``missing_columns`` and ``reason`` (null when accepted)."""
    any_missing = F.lit(False)
    for c in AUTH_COLUMNS:
        any_missing = any_missing | is_missing(c)
    event_time = integer_time("time")
    return raw.select(
        *AUTH_COLUMNS,
        event_time.alias("event_time"),
        missing_column_list(AUTH_COLUMNS).alias("missing_columns"),
        F.when(any_missing, F.lit(MISSING_FIELD))
        .when(event_time.isNull(), F.lit(BAD_TIME))
        .alias("reason"),
    )


def accepted_auth(raw: DataFrame) -> DataFrame:
    """Usable raw events: the nine text columns plus ``event_time`` (bigint)."""
    cond = F.lit(True)
    for c in AUTH_COLUMNS:
        cond = cond & ~is_missing(c)
    event_time = integer_time("time")
    return raw.filter(cond & event_time.isNotNull()).select(*AUTH_COLUMNS, event_time.alias("event_time"))


def rejected_auth(raw: DataFrame) -> DataFrame:
    """The quarantine: every unusable row, repeats kept, with reason and missing columns."""
    q = with_auth_quality(raw)
    return q.filter(F.col("reason").isNotNull()).select(
        *AUTH_COLUMNS,
        "reason",
        F.when(F.col("reason") == MISSING_FIELD, F.col("missing_columns"))
        .otherwise(F.array().cast("array<string>"))
        .alias("missing_columns"),
    )


def auth_gate_counts(raw: DataFrame) -> DataFrame:
    """One pass of counters over a raw log, including exact repeats (nulls equal to nulls).

    Identical rows are first collapsed with their multiplicity ``_m`` (map-side
    combined, so repeats never concentrate in one task); every counter is then
    a multiplicity-weighted sum over the distinct rows, and the repeat count is
    rows minus distinct rows.  A row is known by its 128-bit content key, its
    time and its missing fields, so its text is never shuffled.
    """
    # One bit for each missing field, and one for a bad time.
    parsed = integer_time("time")
    faults = [*[is_missing(c) for c in AUTH_COLUMNS], ~is_missing("time") & parsed.isNull()]
    bits = sum((F.when(fault, 2**i).otherwise(0) for i, fault in enumerate(faults)), F.lit(0))
    grouped = raw.select(*content_key(AUTH_COLUMNS), parsed.alias("_t"), bits.alias("_faults")).groupBy(
        "_h1", "_h2", "_t", "_faults").agg(F.count(F.lit(1)).alias("_m"))
    m = F.col("_m")
    counters = [F.sum(m).alias("rows"), F.count(F.lit(1)).alias("_distinct")]
    counters += [F.sum(F.when(F.col("_faults").bitwiseAND(2**i) != 0, m).otherwise(0)).alias(name)
                 for i, name in enumerate([*[f"missing_{c}" for c in AUTH_COLUMNS], "bad_time"])]
    counters += [F.min("_t").alias("min_event_time"), F.max("_t").alias("max_event_time")]
    return grouped.agg(*counters).select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        *[F.coalesce(F.col(f"missing_{c}"), F.lit(0)).cast("bigint").alias(f"missing_{c}") for c in AUTH_COLUMNS],
        F.coalesce(F.col("bad_time"), F.lit(0)).cast("bigint").alias("bad_time"),
        "min_event_time",
        "max_event_time",
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("_distinct")).cast("bigint").alias("duplicate_rows"),
    )


def accepted_keys(keys: DataFrame) -> DataFrame:
    """Complete red-team keys (no field missing), each distinct key once."""
    cond = F.lit(True)
    for c in REDTEAM_COLUMNS:
        cond = cond & ~is_missing(c)
    return keys.filter(cond).select(*REDTEAM_COLUMNS).distinct()


def duplicate_row_counts(df: DataFrame) -> DataFrame:
    """rows, distinct_rows (nulls equal) and duplicate_rows over all columns, in one aggregation."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_m"))
    return grouped.agg(
        F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def require(condition: bool, message: str) -> None:
    """Raise ``ValueError`` with ``message`` unless ``condition`` holds."""
    if not condition:
        raise ValueError(message)
