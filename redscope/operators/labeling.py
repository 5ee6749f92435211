"""Existence match of authentication events against the red-team key list.

An event is red-team when its exact text (time, source_user, source_computer,
destination_computer) equals a key (time, user, source_computer,
destination_computer).  Keys are de-duplicated first, so a key listed twice
never doubles an event, while an event logged twice yields two red-team rows.

Join strategy.  The key list grows with the log (a fraction of a percent of
its rows), so it is broadcast only after a bounded count proves it small in
rows and in bytes of key text (``BROADCAST_ROW_LIMIT``,
``BROADCAST_BYTE_LIMIT``); then the match is a map-only broadcast hash join
with no shuffle of the log.  Beyond the bound it becomes a shuffle join, and
aggregating callers first collapse events to (key, features) counts so the
shuffle moves pre-aggregated rows; adaptive execution splits any skewed
partition left over (one service account can source a tenth of all events).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redscope.config import BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT
from redscope.operators.quality import accepted_keys
from redscope.schemas import AUTH_KEY_COLUMNS, REDTEAM_COLUMNS

_KEY_ALIASES = ["_k_time", "_k_user", "_k_source_computer", "_k_destination_computer"]


def fits_in(df: DataFrame, limit: int) -> bool:
    """True when ``df`` provably holds at most ``limit`` rows (reads at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def _renamed_keys(keys: DataFrame) -> DataFrame:
    return keys.select(*[F.col(c).alias(a) for c, a in zip(REDTEAM_COLUMNS, _KEY_ALIASES)])


def _key_condition(events: DataFrame, keys: DataFrame) -> Column:
    cond = None
    for ec, kc in zip(AUTH_KEY_COLUMNS, _KEY_ALIASES):
        term = events[ec] == keys[kc]
        cond = term if cond is None else cond & term
    return cond


def text_fits_in(df: DataFrame, row_limit: int, byte_limit: int) -> bool:
    """True when ``df`` provably holds at most ``row_limit`` rows and ``byte_limit`` bytes of text.

    Reads at most ``row_limit + 1`` rows; the byte count is the UTF-8 length of
    every column cast to text, so long account names count at their real size.
    """
    head = df.limit(row_limit + 1)
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(0))
    r = head.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).collect()[0]
    return int(r["n"]) <= row_limit and int(r["b"] or 0) <= byte_limit


def key_table(keys_raw: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT,
              byte_limit: int = BROADCAST_BYTE_LIMIT) -> tuple[DataFrame, bool]:
    """Distinct complete keys with renamed columns, and whether they may be broadcast."""
    keys = _renamed_keys(accepted_keys(keys_raw))
    small = text_fits_in(keys_raw, broadcast_limit, byte_limit) or text_fits_in(keys, broadcast_limit, byte_limit)
    return keys, small


def attach_redteam(
    events: DataFrame,
    keys_raw: DataFrame,
    flag: str = "is_redteam",
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Every event once, plus boolean ``flag``: does a key match it exactly."""
    keys, small = key_table(keys_raw, broadcast_limit)
    marked = keys.withColumn("_hit", F.lit(True))
    if small:
        marked = F.broadcast(marked)
    joined = events.join(marked, _key_condition(events, marked), "left")
    return joined.select(*[events[c] for c in events.columns], F.coalesce(F.col("_hit"), F.lit(False)).alias(flag))


def matching_events(events: DataFrame, keys_raw: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Events with a matching key (left semi join), repeats kept."""
    keys, small = key_table(keys_raw, broadcast_limit)
    right = F.broadcast(keys) if small else keys
    return events.join(right, _key_condition(events, right), "left_semi")


def non_matching_events(events: DataFrame, keys_raw: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Events no key matches (left anti join), repeats kept."""
    keys, small = key_table(keys_raw, broadcast_limit)
    right = F.broadcast(keys) if small else keys
    return events.join(right, _key_condition(events, right), "left_anti")


def labelled_counts(
    events: DataFrame,
    keys_raw: DataFrame,
    group_cols: list[Column],
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Per group: ``events``, ``redteam`` and ``normal`` counts of matched events.

    ``group_cols`` are aliased column expressions over ``events``.  With a
    small key list the match is a broadcast join followed by one aggregation.
    With a large one, events are first aggregated to (key, group) counts -
    map-side combined, so hot accounts shrink before any shuffle - and only
    those counts are joined to the keys.
    """
    keys, small = key_table(keys_raw, broadcast_limit)
    if small:
        marked = F.broadcast(keys.withColumn("_hit", F.lit(True)))
        joined = events.join(marked, _key_condition(events, marked), "left")
        hit = F.col("_hit").isNotNull()
        projected = joined.select(*group_cols, hit.alias("_hit"))
        group_names = projected.columns[:-1]
        return projected.groupBy(*group_names).agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("_hit")).alias("redteam"),
        ).withColumn("normal", F.col("events") - F.col("redteam"))
    projected = events.select(*AUTH_KEY_COLUMNS, *group_cols)
    group_names = projected.columns[len(AUTH_KEY_COLUMNS):]
    pre = projected.groupBy(*AUTH_KEY_COLUMNS, *group_names).agg(F.count(F.lit(1)).alias("_n"))
    marked = keys.withColumn("_hit", F.lit(True))
    joined = pre.join(marked, _key_condition(pre, marked), "left")
    return (
        joined.groupBy(*group_names)
        .agg(
            F.sum("_n").alias("events"),
            F.sum(F.when(F.col("_hit").isNotNull(), F.col("_n")).otherwise(0)).alias("redteam"),
        )
        .withColumn("normal", F.col("events") - F.col("redteam"))
    )


def key_event_counts(events: DataFrame, keys_raw: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """For every distinct complete key: how often it is listed and how many events it matches.

    Only events that match some key (a semi join) are aggregated, so the
    per-key aggregation is as small as the red-team activity itself.
    """
    from redscope.functions.missing import is_missing

    complete = F.lit(True)
    for c in REDTEAM_COLUMNS:
        complete = complete & ~is_missing(c)
    listed = keys_raw.filter(complete).groupBy(*REDTEAM_COLUMNS).agg(F.count(F.lit(1)).alias("listed"))
    hits = matching_events(events.select(*AUTH_KEY_COLUMNS), keys_raw, broadcast_limit)
    per_key = hits.groupBy(*AUTH_KEY_COLUMNS).agg(F.count(F.lit(1)).alias("events"))
    per_key = per_key.select(
        *[F.col(a).alias(b) for a, b in zip(AUTH_KEY_COLUMNS, _KEY_ALIASES)], "events"
    )
    joined = listed.join(
        per_key,
        (listed["time"] == per_key["_k_time"])
        & (listed["user"] == per_key["_k_user"])
        & (listed["source_computer"] == per_key["_k_source_computer"])
        & (listed["destination_computer"] == per_key["_k_destination_computer"]),
        "left",
    )
    return joined.select(
        *[listed[c] for c in REDTEAM_COLUMNS],
        F.col("listed").cast("bigint").alias("listed"),
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
    )
