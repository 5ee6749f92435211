"""Ingest the raw log and prepare the labelled training sample.

Ingest validates every raw row once and writes the accepted rows with their
parsed time as a day-partitioned Parquet table (so later time filters prune
whole days) plus a quarantine table of rejected rows with their reasons.
Preparation labels events by the exact key match, keeps every red-team event
and a capped, seeded uniform sample of normal events, and writes the sample,
its run statistics and the quarantine.

Both jobs write through Spark's job commit protocol and overwrite their own
output folders as a whole (dynamic partition overwrite for the day table), so
re-running after a stop yields the same table with no row lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from redscope import config
from redscope.functions.features import auth_feature_columns, day_index
from redscope.operators import labeling, quality, sampling
from redscope.plans import auth_log as log_jobs
from redscope.plans.sql_fragments import LABELLED_CTE
from redscope.schemas import AUTH_COLUMNS
from redscope.sources import sinks, tables


def ingest(raw: DataFrame, output_dir: str, *inputs: str) -> dict:
    """Write accepted rows by day, the quarantine and both counts below ``output_dir``; return the counts."""
    sinks.ensure_distinct_paths(output_dir, *inputs)
    spark = raw.sparkSession
    q = quality.with_auth_quality(raw)
    accepted = q.filter(F.col("reason").isNull()).select(*AUTH_COLUMNS, "event_time",
                                                        day_index("event_time").alias("day"))
    rejected = q.filter(F.col("reason").isNotNull()).select(
        *AUTH_COLUMNS, "reason",
        F.when(F.col("reason") == quality.MISSING_FIELD, F.col("missing_columns"))
        .otherwise(F.array().cast("array<string>")).alias("missing_columns"))
    # Both writes count their rows on the way.
    written, quarantined = Observation(), Observation()
    rows = F.count(F.lit(1)).alias("rows")
    # The whole table is replaced, so days of an earlier run do not stay.
    sinks.write_table(accepted.observe(written, rows), f"{output_dir}/events", partition_by=["day"], mode="overwrite",
                      options={"partitionOverwriteMode": "static"})
    sinks.write_table(rejected.observe(quarantined, rows), f"{output_dir}/quarantine", mode="overwrite")
    counts = {"accepted": written.get["rows"], "rejected": quarantined.get["rows"]}
    sinks.write_document(spark.createDataFrame([counts], "accepted bigint, rejected bigint"), f"{output_dir}/counts",
                         mode="overwrite")
    return counts


def ingest_auth_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the raw log and return the accepted rows of the day-partitioned table written."""
    out = output_dir or config.fresh_work_dir(spark, "ingest")
    ingest(tables.auth_log(spark, data_dir), out, tables.table_path(data_dir, tables.AUTH_LOG))
    events = spark.read.parquet(f"{out}/events")
    return events.select(*AUTH_COLUMNS, "event_time", F.col("day").cast("bigint"))


INGEST_AUTH_LOG_SQL = f"""
WITH {LABELLED_CTE}
SELECT {", ".join(AUTH_COLUMNS)}, event_time,
       CAST((event_time - (((event_time % 86400) + 86400) % 86400)) // 86400 AS BIGINT) AS day
FROM accepted
"""


def prepare_sample(raw: DataFrame, keys_raw: DataFrame, output_dir: str, negative_ratio: int = config.NEGATIVE_RATIO,
                   max_negatives: int = config.MAX_NEGATIVES, seed: int = config.SEED,
                   inputs: tuple = ()) -> DataFrame:
    """Write the prepared sample, its statistics and the quarantine; return the statistics row."""
    quality.require(negative_ratio >= 1 and max_negatives >= 1, "negative_ratio and max_negatives must be at least 1")
    sinks.ensure_distinct_paths(output_dir, *inputs)
    spark = raw.sparkSession
    rare, counts = log_jobs.rare_rows(raw, keys_raw)
    quality.require(counts["matched"] > 0, "no authentication event matches a red-team key")
    seen = counts["scanned"] - counts["matched"]
    k, _ = sampling.negative_cap(counts["matched"], seen, negative_ratio, max_negatives)
    cols = AUTH_COLUMNS + ["event_time"]
    normals = labeling.non_matching_events(quality.accepted_auth(raw), keys_raw).select(*cols)
    sampled = sampling.sample_rows(normals, cols, k, seen, seed)
    positives = rare.filter(F.col("reason").isNull()).select(*cols)
    rows = positives.withColumn("redteam", F.lit("redteam")).unionByName(sampled.withColumn("redteam", F.lit("normal")))
    sample = rows.select("time", *auth_feature_columns(), "redteam")
    sinks.write_table(sample, f"{output_dir}/sample", mode="overwrite")
    sinks.write_table(quality.rejected_auth(rare), f"{output_dir}/quarantine", mode="overwrite")
    stats = log_jobs.stats_row(spark, counts, negative_ratio, max_negatives)
    sinks.write_document(stats, f"{output_dir}/stats", mode="overwrite")
    return stats


def prepare_training_sample(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            negative_ratio: int = config.NEGATIVE_RATIO, max_negatives: int = config.MAX_NEGATIVES,
                            seed: int = config.SEED) -> DataFrame:
    """Every red-team event plus a capped uniform sample of normal events, as identifier-free features."""
    out = output_dir or config.fresh_work_dir(spark, "prepare")
    prepare_sample(
        tables.auth_log(spark, data_dir), tables.redteam_keys(spark, data_dir), out, negative_ratio, max_negatives,
        seed, inputs=(tables.table_path(data_dir, tables.AUTH_LOG), tables.table_path(data_dir, tables.REDTEAM_KEYS)),
    )
    return spark.read.parquet(f"{out}/sample")

