"""The labelled log with temporary keys in place of names."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redscope import config
from redscope.functions.features import auth_feature_columns
from redscope.operators import quality
from redscope.plans.history import labelled_events, log_period
from redscope.plans.periods import period_bounds
from redscope.sources import sinks, tables

NAMES = {"user": ["source_user", "destination_user"], "computer": ["source_computer", "destination_computer"]}


def name_key(secret: str, kind: str, name: Column) -> Column:
    """A whole number from the SHA-256 digest of a name behind a secret; kinds have separate keys."""
    return F.conv(F.substring(F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), name), 256), 1, 15), 16, 10).cast("bigint")


def _collides(events: DataFrame, secret: str) -> bool:
    """Whether two names of a kind share a key."""
    for kind, columns in NAMES.items():
        names = events.select(F.explode(F.array(*columns)).alias("name")).distinct()
        keys = names.groupBy(name_key(secret, kind, F.col("name")).alias("key")).count()
        if keys.filter("count > 1").limit(1).count():
            return True
    return False


def deidentify_auth_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every usable event with its period, features, class, and keys for users and computers.

    Equal names have equal keys in both columns, so histories and groups stay
    intact.  The secret behind the keys is drawn for this run and kept nowhere.  A
    secret under which two names share a key is replaced.  Written by period, with
    the rejected rows beside it.
    """
    out = output_dir or config.fresh_work_dir(spark, "deidentified")
    sinks.ensure_distinct_paths(out, tables.table_path(data_dir, tables.AUTH_LOG), tables.table_path(data_dir, tables.REDTEAM_KEYS))
    events = labelled_events(spark, data_dir)
    secret = secrets.token_hex(32)
    while _collides(events, secret):
        secret = secrets.token_hex(32)
    bounds, _ = period_bounds(spark, data_dir)
    period = F.lit(None).cast("string") if bounds is None else log_period(*bounds)
    keys = [name_key(secret, kind, F.col(c)).alias(f"{c}_key") for c in ("source_user", "destination_user", "source_computer", "destination_computer")
            for kind in NAMES if c in NAMES[kind]]
    rows = events.select("event_time", period.alias("period"), *keys, *auth_feature_columns(),
                         F.when(F.col("is_redteam"), "redteam").otherwise("normal").alias("redteam"))
    sinks.write_table(quality.rejected_auth(tables.auth_log(spark, data_dir)), f"{out}/quarantine")
    sinks.write_table(rows, f"{out}/events", partition_by=["period"])
    return spark.read.schema(rows.schema).parquet(f"{out}/events").select(*rows.columns)
