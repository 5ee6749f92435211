"""Jobs over the raw authentication log and the red-team key list.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
Reference SQL constants (``*_SQL``) state the same results for DuckDB over
the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redscope import config
from redscope.functions.features import auth_feature_columns, hour_of_day
from redscope.functions.scorecard import load_scorecard
from redscope.operators import labeling, quality, ranking, sampling
from redscope.plans.sql_fragments import KEY_COMPLETE_SQL, LABELLED_CTE, auth_score_sql
from redscope.schemas import AUTH_COLUMNS, AUTH_FEATURES, REDTEAM_COLUMNS
from redscope.sources import tables

REDTEAM = "redteam"
NORMAL = "normal"


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.accepted_auth(tables.auth_log(spark, data_dir))


def _class_name(flag: str = "is_redteam"):
    return F.when(F.col(flag), F.lit(REDTEAM)).otherwise(F.lit(NORMAL))


# ---------------------------------------------------------------------------
# Labelling and features


def label_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red-team and normal event counts per hour of day over the whole log."""
    events = _accepted(spark, data_dir)
    counts = labeling.labelled_counts(events, tables.redteam_keys(spark, data_dir), [hour_of_day().alias("hour_of_day")])
    return counts.select(
        F.col("hour_of_day").cast("bigint"),
        F.col("events").cast("bigint"),
        F.col("redteam").cast("bigint"),
        F.col("normal").cast("bigint"),
    )


LABEL_COUNTS_BY_HOUR_SQL = f"""
WITH {LABELLED_CTE}
SELECT CAST(hour_of_day AS BIGINT) AS hour_of_day, count(*) AS events,
       CAST(sum(CASE WHEN is_redteam THEN 1 ELSE 0 END) AS BIGINT) AS redteam,
       CAST(sum(CASE WHEN is_redteam THEN 0 ELSE 1 END) AS BIGINT) AS normal
FROM labelled GROUP BY hour_of_day
"""


def auth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of every usable event, identifiers dropped."""
    events = _accepted(spark, data_dir)
    return events.select("time", "event_time", *auth_feature_columns())


AUTH_FEATURES_SQL = f"""
WITH {LABELLED_CTE}
SELECT time, event_time, authentication_type, logon_type, orientation, success,
       CAST(hour_of_day AS BIGINT) AS hour_of_day, machine_account, same_computer
FROM labelled
"""


def label_auth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable event with its class from the exact four-key match."""
    events = _accepted(spark, data_dir).select(*AUTH_COLUMNS)
    marked = labeling.attach_redteam(events, tables.redteam_keys(spark, data_dir))
    return marked.select(*AUTH_COLUMNS, _class_name().alias("redteam"))


LABEL_AUTH_EVENTS_SQL = f"""
WITH {LABELLED_CTE}
SELECT {", ".join(AUTH_COLUMNS)}, CASE WHEN is_redteam THEN 'redteam' ELSE 'normal' END AS redteam
FROM labelled
"""


def redteam_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable events that match a red-team key (semi join)."""
    events = _accepted(spark, data_dir).select(*AUTH_COLUMNS)
    return labeling.matching_events(events, tables.redteam_keys(spark, data_dir))


REDTEAM_EVENTS_SQL = f"""
WITH {LABELLED_CTE}
SELECT {", ".join(AUTH_COLUMNS)} FROM labelled WHERE is_redteam
"""


def normal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable events that match no red-team key (anti join)."""
    events = _accepted(spark, data_dir).select(*AUTH_COLUMNS)
    return labeling.non_matching_events(events, tables.redteam_keys(spark, data_dir))


NORMAL_EVENTS_SQL = f"""
WITH {LABELLED_CTE}
SELECT {", ".join(AUTH_COLUMNS)} FROM labelled WHERE NOT is_redteam
"""


def redteam_key_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complete red-team keys; fails when no key is usable."""
    keys = quality.accepted_keys(tables.redteam_keys(spark, data_dir))
    quality.require(keys.limit(1).count() == 1, "red-team key list has no complete key")
    return keys


REDTEAM_KEY_LIST_SQL = f"""
WITH {LABELLED_CTE}
SELECT time, "user", source_computer, destination_computer FROM keys
"""


def feature_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feature combinations of the labelled log with class counts."""
    events = _accepted(spark, data_dir)
    counts = labeling.labelled_counts(events, tables.redteam_keys(spark, data_dir), auth_feature_columns())
    return counts.select(
        *AUTH_FEATURES,
        F.col("redteam").cast("bigint"),
        F.col("normal").cast("bigint"),
    )


FEATURE_CELLS_SQL = f"""
WITH {LABELLED_CTE}
SELECT authentication_type, logon_type, orientation, success, CAST(hour_of_day AS BIGINT) AS hour_of_day,
       machine_account, same_computer,
       CAST(sum(CASE WHEN is_redteam THEN 1 ELSE 0 END) AS BIGINT) AS redteam,
       CAST(sum(CASE WHEN is_redteam THEN 0 ELSE 1 END) AS BIGINT) AS normal
FROM labelled
GROUP BY authentication_type, logon_type, orientation, success, hour_of_day, machine_account, same_computer
"""


# ---------------------------------------------------------------------------
# Quality gates and quarantine


def raw_row_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: every unusable raw row with its reason."""
    return quality.rejected_auth(tables.auth_log(spark, data_dir))


def _missing_list_sql() -> str:
    from redscope.plans.sql_fragments import missing_sql

    items = ", ".join(f"CASE WHEN {missing_sql(c)} THEN '{c}' END" for c in AUTH_COLUMNS)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def _raw_row_quality_sql() -> str:
    from redscope.plans.sql_fragments import AUTH_COMPLETE_SQL, EVENT_TIME_SQL, INTEGER_TIME_SQL

    ok_time = f"({INTEGER_TIME_SQL} AND {EVENT_TIME_SQL} IS NOT NULL)"
    return f"""
SELECT {", ".join(AUTH_COLUMNS)},
       CASE WHEN NOT ({AUTH_COMPLETE_SQL}) THEN 'missing_field' ELSE 'bad_time' END AS reason,
       CASE WHEN NOT ({AUTH_COMPLETE_SQL}) THEN {_missing_list_sql()} ELSE []::VARCHAR[] END AS missing_columns
FROM auth_log
WHERE NOT ({AUTH_COMPLETE_SQL}) OR NOT coalesce({ok_time}, false)
"""


RAW_ROW_QUALITY_SQL = _raw_row_quality_sql()


def auth_log_gate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of data-quality counters over the raw log."""
    return quality.auth_gate_counts(tables.auth_log(spark, data_dir))


def _gate_counts_sql() -> str:
    from redscope.plans.sql_fragments import EVENT_TIME_SQL, INTEGER_TIME_SQL, missing_sql

    missing = ",\n       ".join(
        f"CAST(count(*) FILTER (WHERE {missing_sql(c)}) AS BIGINT) AS missing_{c}" for c in AUTH_COLUMNS
    )
    parsed = f"CASE WHEN {INTEGER_TIME_SQL} THEN {EVENT_TIME_SQL} END"
    return f"""
SELECT count(*) AS rows,
       {missing},
       CAST(count(*) FILTER (WHERE NOT {missing_sql('time')} AND {parsed} IS NULL) AS BIGINT) AS bad_time,
       min({parsed}) AS min_event_time, max({parsed}) AS max_event_time,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM auth_log)) AS duplicate_rows
FROM auth_log
"""


AUTH_LOG_GATE_COUNTS_SQL = _gate_counts_sql()


# ---------------------------------------------------------------------------
# Key coverage


def key_match_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct key: times listed and events matched (possibly 0)."""
    events = _accepted(spark, data_dir)
    return labeling.key_event_counts(events, tables.redteam_keys(spark, data_dir))


KEY_MATCH_MULTIPLICITY_SQL = f"""
WITH {LABELLED_CTE},
listed AS (
  SELECT time, "user", source_computer, destination_computer, count(*) AS listed
  FROM redteam_keys WHERE {KEY_COMPLETE_SQL}
  GROUP BY ALL
)
SELECT l.time, l."user", l.source_computer, l.destination_computer, CAST(l.listed AS BIGINT) AS listed,
       (SELECT count(*) FROM accepted a WHERE a.time = l.time AND a.source_user = l."user"
          AND a.source_computer = l.source_computer AND a.destination_computer = l.destination_computer) AS events
FROM listed l
"""


def unmatched_redteam_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complete keys that equal no usable event."""
    counts = key_match_multiplicity(spark, data_dir)
    return counts.filter(F.col("events") == 0).select(*REDTEAM_COLUMNS)


UNMATCHED_REDTEAM_KEYS_SQL = f"""
WITH {LABELLED_CTE}
SELECT k.time, k."user", k.source_computer, k.destination_computer FROM keys k
WHERE NOT EXISTS (SELECT 1 FROM accepted a WHERE a.time = k.time AND a.source_user = k."user"
                  AND a.source_computer = k.source_computer AND a.destination_computer = k.destination_computer)
"""


# ---------------------------------------------------------------------------
# Preparation counts and samples


def _match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: scanned (accepted rows) and matched (rows equal to a key)."""
    events = _accepted(spark, data_dir)
    counts = labeling.labelled_counts(events, tables.redteam_keys(spark, data_dir), [])
    return counts.select(
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("scanned"),
        F.coalesce(F.col("redteam"), F.lit(0)).cast("bigint").alias("matched"),
    )


def negative_cap(spark: SparkSession, data_dir: str, negative_ratio: int = config.NEGATIVE_RATIO,
                 max_negatives: int = config.MAX_NEGATIVES) -> DataFrame:
    """How many normal events the prepared sample may hold, and which limit binds."""
    quality.require(negative_ratio >= 1 and max_negatives >= 1, "negative_ratio and max_negatives must be at least 1")
    totals = _match_totals(spark, data_dir)
    normals = F.col("scanned") - F.col("matched")
    ratio_cap = F.col("matched") * F.lit(int(negative_ratio))
    selected = F.least(normals, ratio_cap, F.lit(int(max_negatives)).cast("bigint"))
    return totals.select(
        F.col("matched"),
        normals.cast("bigint").alias("normals"),
        ratio_cap.cast("bigint").alias("ratio_cap"),
        selected.cast("bigint").alias("selected"),
        F.when(selected == normals, F.lit("normals")).when(selected == ratio_cap, F.lit("ratio")).otherwise(F.lit("max"))
        .alias("binding"),
    )


def _negative_cap_sql(ratio: int, cap: int) -> str:
    return f"""
WITH {LABELLED_CTE},
t AS (SELECT CAST(count(*) FILTER (WHERE is_redteam) AS BIGINT) AS matched,
             CAST(count(*) FILTER (WHERE NOT is_redteam) AS BIGINT) AS normals FROM labelled),
c AS (SELECT matched, normals, matched * {ratio} AS ratio_cap,
             least(normals, matched * {ratio}, {cap}) AS selected FROM t)
SELECT matched, normals, CAST(ratio_cap AS BIGINT) AS ratio_cap, CAST(selected AS BIGINT) AS selected,
       CASE WHEN selected = normals THEN 'normals' WHEN selected = ratio_cap THEN 'ratio' ELSE 'max' END AS binding
FROM c
"""


NEGATIVE_CAP_SQL = _negative_cap_sql(config.NEGATIVE_RATIO, config.MAX_NEGATIVES)


def prepare_stats(spark: SparkSession, data_dir: str, negative_ratio: int = config.NEGATIVE_RATIO,
                  max_negatives: int = config.MAX_NEGATIVES) -> DataFrame:
    """Run statistics of sample preparation (one row)."""
    quality.require(negative_ratio >= 1 and max_negatives >= 1, "negative_ratio and max_negatives must be at least 1")
    _, counts = rare_rows(tables.auth_log(spark, data_dir), tables.redteam_keys(spark, data_dir))
    return stats_row(spark, counts, negative_ratio, max_negatives)


def rare_rows(raw: DataFrame, keys_raw: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """The rejected and the red-team rows of the log, kept, and the log's preparation counts.

    Both kinds are rare, so one pass over the log writes them, and the counts
    and the keys' coverage follow from them and the log's number of rows.
    Rejected rows carry a ``reason``.
    """
    marked = labeling.attach_redteam(quality.with_auth_quality(raw), keys_raw)
    rare = sampling.materialise(marked.filter(F.col("reason").isNotNull() | F.col("is_redteam")))
    found = rare.agg(F.count("reason").alias("rejected"), F.count_if(F.col("reason").isNull()).alias("matched")).first()
    coverage = labeling.key_event_counts(rare.filter(F.col("reason").isNull()), keys_raw)
    unmatched = coverage.agg(F.count_if(F.col("events") == 0).alias("n")).first()["n"]
    counts = {"scanned": raw.count() - found["rejected"], "rejected": found["rejected"], "matched": found["matched"],
              "unmatched": unmatched}
    return rare, counts


def stats_row(spark: SparkSession, counts: dict[str, int], ratio: int, cap: int) -> DataFrame:
    """The run statistics of sample preparation from the counts of ``rare_rows``."""
    seen = counts["scanned"] - counts["matched"]
    sampled, _ = sampling.negative_cap(counts["matched"], seen, ratio, cap)
    return spark.createDataFrame(
        [(counts["scanned"], counts["rejected"], counts["matched"], seen, sampled, counts["matched"] + sampled,
          counts["unmatched"])],
        "auth_events_scanned bigint, rows_rejected bigint, redteam_events_matched bigint, normal_events_seen bigint, "
        "normal_events_sampled bigint, rows_written bigint, redteam_keys_unmatched bigint",
    )


def _prepare_stats_sql(ratio: int, cap: int) -> str:
    return f"""
WITH {LABELLED_CTE},
t AS (SELECT count(*) AS scanned, count(*) FILTER (WHERE is_redteam) AS matched FROM labelled)
SELECT CAST(scanned AS BIGINT) AS auth_events_scanned,
       CAST((SELECT count(*) FROM auth_log) - scanned AS BIGINT) AS rows_rejected,
       CAST(matched AS BIGINT) AS redteam_events_matched,
       CAST(scanned - matched AS BIGINT) AS normal_events_seen,
       CAST(least(scanned - matched, matched * {ratio}, {cap}) AS BIGINT) AS normal_events_sampled,
       CAST(matched + least(scanned - matched, matched * {ratio}, {cap}) AS BIGINT) AS rows_written,
       CAST((SELECT count(*) FROM keys k WHERE NOT EXISTS (
             SELECT 1 FROM accepted a WHERE a.time = k.time AND a.source_user = k."user"
             AND a.source_computer = k.source_computer AND a.destination_computer = k.destination_computer))
            AS BIGINT) AS redteam_keys_unmatched
FROM t
"""


PREPARE_STATS_SQL = _prepare_stats_sql(config.NEGATIVE_RATIO, config.MAX_NEGATIVES)


def uniform_negative_sample(spark: SparkSession, data_dir: str, k: int = config.MAX_NEGATIVES,
                            seed: int = config.SEED) -> DataFrame:
    """A seeded uniform draw of min(k, normal events) normal events, independent of partitioning."""
    events = _accepted(spark, data_dir).select(*AUTH_COLUMNS)
    normals = labeling.non_matching_events(events, tables.redteam_keys(spark, data_dir))
    total = normals.count()
    return sampling.sample_rows(normals, AUTH_COLUMNS, k, total, seed)


# ---------------------------------------------------------------------------
# Scorecard over the whole labelled log


def _scored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _accepted(spark, data_dir)
    marked = labeling.attach_redteam(events, tables.redteam_keys(spark, data_dir))
    card = load_scorecard(tables.feature_weights(spark, data_dir), "auth")
    feats = marked.select("event_time", "is_redteam", *auth_feature_columns())
    return feats.withColumn("score", card.score())


def natural_prevalence_metrics(spark: SparkSession, data_dir: str,
                               threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Scorecard ranking metrics and confusion on every labelled event (no sampling)."""
    scored = _scored_log(spark, data_dir)
    cells = ranking.score_cells(scored, "score", "is_redteam")
    summary = ranking.ranking_summary(ranking.cumulative_cells(cells))
    conf = ranking.confusion_from_cells(cells, threshold)
    row = summary.withColumn("_one", F.lit(1)).join(conf.withColumn("_one", F.lit(1)), "_one")
    r = ranking.rates()
    return row.select(
        (F.col("positives") + F.col("negatives")).cast("bigint").alias("rows"),
        F.col("positives"),
        "roc_auc",
        "average_precision",
        "true_positives",
        "false_positives",
        r["precision"].alias("precision"),
        r["recall"].alias("recall"),
    )


def _natural_metrics_sql(threshold: float) -> str:
    return f"""
WITH {LABELLED_CTE},
scored AS (SELECT is_redteam AS y, {auth_score_sql('l')} AS score FROM labelled l),
cells AS (SELECT score, sum(CASE WHEN y THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN y THEN 0 ELSE 1 END) AS neg
          FROM scored GROUP BY score),
cum AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp_ge, sum(neg) OVER (ORDER BY score DESC) AS fp_ge,
               sum(pos) OVER () AS "P", sum(neg) OVER () AS "N" FROM cells),
m AS (SELECT max("P") AS P, max("N") AS N,
             sum(neg * (tp_ge - pos + pos / 2.0)) AS auc_sum,
             sum(CASE WHEN pos > 0 THEN pos * (tp_ge / (tp_ge + fp_ge)) END) AS ap_sum,
             sum(CASE WHEN score >= {threshold} THEN pos ELSE 0 END) AS tp,
             sum(CASE WHEN score >= {threshold} THEN neg ELSE 0 END) AS fp FROM cum)
SELECT CAST(P + N AS BIGINT) AS rows, CAST(P AS BIGINT) AS positives,
       CASE WHEN P > 0 AND N > 0 THEN auc_sum / (P * N) END AS roc_auc,
       CASE WHEN P > 0 THEN ap_sum / P END AS average_precision,
       CAST(tp AS BIGINT) AS true_positives, CAST(fp AS BIGINT) AS false_positives,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN P = 0 THEN 0.0 ELSE tp / P END AS recall
FROM m
"""


NATURAL_PREVALENCE_METRICS_SQL = _natural_metrics_sql(config.DEFAULT_THRESHOLD)


def binned_ranking_metrics(spark: SparkSession, data_dir: str, bins: int = 1024) -> DataFrame:
    """ROC-AUC and average precision over fixed score bins (rows in a bin are tied)."""
    scored = _scored_log(spark, data_dir)
    cells = ranking.binned_cells(scored, "score", "is_redteam", bins)
    summary = ranking.ranking_summary(ranking.cumulative_cells(cells))
    used = cells.agg(F.count(F.lit(1)).alias("bins_used"))
    row = summary.withColumn("_one", F.lit(1)).join(used.withColumn("_one", F.lit(1)), "_one")
    return row.select(
        (F.col("positives") + F.col("negatives")).cast("bigint").alias("rows"),
        F.col("positives"),
        F.col("bins_used").cast("bigint"),
        "roc_auc",
        "average_precision",
    )


BINNED_RANKING_METRICS_SQL = f"""
WITH {LABELLED_CTE},
scored AS (SELECT is_redteam AS y, {auth_score_sql('l')} AS score FROM labelled l),
cells AS (SELECT least(floor(score * 1024), 1023) AS score,
                 sum(CASE WHEN y THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN y THEN 0 ELSE 1 END) AS neg
          FROM scored GROUP BY 1),
cum AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp_ge, sum(neg) OVER (ORDER BY score DESC) AS fp_ge,
               sum(pos) OVER () AS "P", sum(neg) OVER () AS "N" FROM cells),
m AS (SELECT max("P") AS P, max("N") AS N, count(*) AS bins_used,
             sum(neg * (tp_ge - pos + pos / 2.0)) AS auc_sum,
             sum(CASE WHEN pos > 0 THEN pos * (tp_ge / (tp_ge + fp_ge)) END) AS ap_sum FROM cum)
SELECT CAST(P + N AS BIGINT) AS rows, CAST(P AS BIGINT) AS positives, CAST(bins_used AS BIGINT) AS bins_used,
       CASE WHEN P > 0 AND N > 0 THEN auc_sum / (P * N) END AS roc_auc,
       CASE WHEN P > 0 THEN ap_sum / P END AS average_precision
FROM m
"""


def alert_volume_hourly_at_threshold(spark: SparkSession, data_dir: str,
                                     threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Per hour: usable events and those whose scorecard score reaches the threshold."""
    from redscope.functions.features import hour_start

    events = _accepted(spark, data_dir)
    card = load_scorecard(tables.feature_weights(spark, data_dir), "auth")
    scored = events.select(hour_start().alias("hour_start"), *auth_feature_columns()).withColumn("score", card.score())
    flagged = ~F.isnan("score") & (F.col("score") >= F.lit(float(threshold)))
    return scored.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(flagged).alias("alerts")
    ).select(F.col("hour_start").cast("bigint"), F.col("events").cast("bigint"), F.col("alerts").cast("bigint"))


def _hourly_sql(threshold: float) -> str:
    return f"""
WITH {LABELLED_CTE}
SELECT CAST(event_time - (((event_time % 3600) + 3600) % 3600) AS BIGINT) AS hour_start,
       count(*) AS events,
       CAST(count(*) FILTER (WHERE {auth_score_sql('l')} >= {threshold}) AS BIGINT) AS alerts
FROM labelled l GROUP BY 1
"""


ALERT_VOLUME_HOURLY_AT_THRESHOLD_SQL = _hourly_sql(config.DEFAULT_THRESHOLD)
