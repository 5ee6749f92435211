"""Extensions the original workflow named as missing: history features, unseen
entities, periods assigned before sampling and group-disjoint splits.

They answer whether a model that looks fine on a random split would survive
deployment: with entity history, on users and hosts never seen in training,
and with natural-prevalence validation and test periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redscope import config
from redscope.functions.features import auth_feature_columns
from redscope.functions.hashing import seeded_uniform
from redscope.functions.scorecard import load_scorecard
from redscope.operators import history, labeling, quality, ranking, sampling, splits
from redscope.plans.sql_fragments import LABELLED_CTE, auth_score_sql
from redscope.schemas import AUTH_COLUMNS
from redscope.sources import sinks, tables

PERIODS = ["train", "validation", "test", "after"]


def labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable events of the log with ``is_redteam``."""
    events = quality.accepted_auth(tables.auth_log(spark, data_dir))
    return labeling.attach_redteam(events, tables.redteam_keys(spark, data_dir))


# ---------------------------------------------------------------------------
# History features


def user_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: the source user's earlier events, distinct earlier destinations, seconds since the last."""
    events = quality.accepted_auth(tables.auth_log(spark, data_dir)).select(
        "time", "source_user", "destination_computer", "event_time")
    out = history.prior_history(events, "source_user")
    return out.select("time", "source_user", "destination_computer", "event_time", "prior_events",
                      "prior_destinations", "seconds_since_last")


def host_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: the source computer's earlier events, distinct earlier destinations, seconds since the last."""
    events = quality.accepted_auth(tables.auth_log(spark, data_dir)).select(
        "time", "source_computer", "destination_computer", "event_time")
    out = history.prior_history(events, "source_computer")
    return out.select("time", "source_computer", "destination_computer", "event_time", "prior_events",
                      "prior_destinations", "seconds_since_last")


def _history_sql(entity: str) -> str:
    return f"""
WITH {LABELLED_CTE},
e AS (SELECT time, {entity}, destination_computer, event_time FROM accepted),
d AS (SELECT DISTINCT {entity}, event_time FROM e),
f AS (SELECT d.{entity}, d.event_time,
             (SELECT count(*) FROM e b WHERE b.{entity} = d.{entity} AND b.event_time < d.event_time) AS prior_events,
             (SELECT count(DISTINCT b.destination_computer) FROM e b
               WHERE b.{entity} = d.{entity} AND b.event_time < d.event_time) AS prior_destinations,
             d.event_time - (SELECT max(b.event_time) FROM e b
               WHERE b.{entity} = d.{entity} AND b.event_time < d.event_time) AS seconds_since_last
      FROM d)
SELECT e.time, e.{entity}, e.destination_computer, e.event_time, CAST(f.prior_events AS BIGINT) AS prior_events,
       CAST(f.prior_destinations AS BIGINT) AS prior_destinations, CAST(f.seconds_since_last AS BIGINT) AS seconds_since_last
FROM e JOIN f ON e.{entity} = f.{entity} AND e.event_time = f.event_time
"""


USER_HISTORY_FEATURES_SQL = _history_sql("source_user")
HOST_HISTORY_FEATURES_SQL = _history_sql("source_computer")


# ---------------------------------------------------------------------------
# Unseen entities


ENTITY_KINDS = {"user": ["source_user"], "host": ["source_computer"], "pair": ["source_user", "destination_computer"]}
_ENTITY_COLUMNS = ["source_user", "source_computer", "destination_computer"]


def _entity_cells(spark: SparkSession, data_dir: str, later: dict[str, Column] | None = None) -> DataFrame:
    """Event counts ``pos`` and ``neg`` per (user, host, destination, in_train) and the ``later`` columns.

    The earlier period, ``in_train``, ends at 60 % of the log's time span.  The
    columns in ``later`` are null there, where only the entities matter.  The
    log is read twice: for its time range and for the cells, which are kept.
    """
    events = quality.accepted_auth(tables.auth_log(spark, data_dir))
    span = events.agg(F.min("event_time").alias("lo"), F.max("event_time").alias("hi")).first()
    cut = 0.0 if span["lo"] is None else span["lo"] + 0.6 * (span["hi"] - span["lo"])
    in_train = F.col("event_time") <= F.lit(cut)
    labelled = labeling.attach_redteam(events, tables.redteam_keys(spark, data_dir))
    rows = labelled.select(*_ENTITY_COLUMNS, in_train.alias("in_train"), "is_redteam", *auth_feature_columns())
    extra = [F.when(~F.col("in_train"), column).alias(name) for name, column in (later or {}).items()]
    return sampling.materialise(rows.groupBy(*_ENTITY_COLUMNS, "in_train", *extra).agg(
        F.count_if("is_redteam").alias("pos"), F.count_if(~F.col("is_redteam")).alias("neg")))


def unseen_entity_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later-period events (and red-team events) whose user, host or user-host pair never appeared in training."""
    cells = _entity_cells(spark, data_dir)
    parts = []
    for kind, cols in ENTITY_KINDS.items():
        later = ~F.col("in_train")
        entities = cells.groupBy(*cols).agg(
            F.bool_or("in_train").alias("seen"),
            F.sum(F.when(later, F.col("pos") + F.col("neg"))).alias("events"),
            F.sum(F.when(later, F.col("pos"))).alias("redteam"))
        unseen = ~F.col("seen")
        counts = {
            "later_events": F.sum("events"), "later_redteam": F.sum("redteam"),
            "unseen_events": F.sum(F.when(unseen, F.col("events"))),
            "unseen_redteam": F.sum(F.when(unseen, F.col("redteam"))),
        }
        parts.append(entities.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in counts.items()])
                     .select(F.lit(kind).alias("kind"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _unseen_sql() -> str:
    def one(kind: str, cond: str) -> str:
        return f"""SELECT '{kind}' AS kind, CAST(count(*) AS BIGINT) AS later_events,
       CAST(count(*) FILTER (WHERE is_redteam) AS BIGINT) AS later_redteam,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM tr WHERE {cond})) AS BIGINT) AS unseen_events,
       CAST(count(*) FILTER (WHERE is_redteam AND NOT EXISTS (SELECT 1 FROM tr WHERE {cond})) AS BIGINT) AS unseen_redteam
FROM lt l"""
    return f"""
WITH {LABELLED_CTE},
b AS (SELECT min(event_time) + 0.6 * (max(event_time) - min(event_time)) AS cut FROM labelled),
tr AS (SELECT l.* FROM labelled l, b WHERE event_time <= cut),
lt AS (SELECT l.* FROM labelled l, b WHERE event_time > cut)
{one('user', 'tr.source_user = l.source_user')}
UNION ALL
{one('host', 'tr.source_computer = l.source_computer')}
UNION ALL
{one('pair', 'tr.source_user = l.source_user AND tr.destination_computer = l.destination_computer')}
"""


UNSEEN_ENTITY_EVALUATION_SQL = _unseen_sql()


def unseen_entity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard ROC-AUC and average precision on later-period events, seen against unseen entities.

    The log is cut at 60 % of its time span, as in ``unseen_entity_evaluation``.
    For each entity kind (source user, source host, user-destination pair),
    every later event is put in the ``seen`` or ``unseen`` population by
    whether its entity appeared in the earlier period, and the fixed auth
    scorecard is evaluated per population: the gap between the two shows how
    the score generalises to accounts and machines it has never seen.
    Later events are collapsed to (entity, score) cells with class counts
    before the join to the earlier entities, so a hot account is one row per
    distinct score.  One row per kind and population that holds later events.
    """
    card = load_scorecard(tables.feature_weights(spark, data_dir), "auth")
    scored = _entity_cells(spark, data_dir, {"score": card.score()})
    parts = []
    for kind, cols in ENTITY_KINDS.items():
        seen = scored.filter("in_train").select(*cols).distinct().withColumn("_seen", F.lit(True))
        later = scored.filter("NOT in_train").groupBy(*cols, "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
        tagged = later.join(seen, cols, "left").withColumn(
            "population", F.when(F.col("_seen").isNull(), F.lit("unseen")).otherwise(F.lit("seen")))
        parts.append(tagged.groupBy("population", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
                     .select(F.lit(kind).alias("kind"), "population", "score", "pos", "neg"))
    cells = sampling.materialise(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    by = ["kind", "population"]
    summary = ranking.ranking_summary(ranking.cumulative_cells(cells, by), by)
    return summary.select(
        "kind",
        "population",
        (F.col("positives") + F.col("negatives")).cast("bigint").alias("events"),
        F.col("positives").alias("redteam"),
        "roc_auc",
        "average_precision",
    )


def _unseen_metrics_sql() -> str:
    def one(kind: str, cond: str) -> str:
        return f"""SELECT '{kind}' AS kind,
         CASE WHEN EXISTS (SELECT 1 FROM sc t WHERE t.in_train AND {cond}) THEN 'seen' ELSE 'unseen' END AS population,
         s.score, s.is_redteam AS y
  FROM sc s WHERE NOT s.in_train"""
    return f"""
WITH {LABELLED_CTE},
b AS (SELECT min(event_time) + 0.6 * (max(event_time) - min(event_time)) AS cut FROM labelled),
sc AS (SELECT l.*, {auth_score_sql('l')} AS score, l.event_time <= b.cut AS in_train FROM labelled l, b),
tagged AS (
  {one('user', 't.source_user = s.source_user')}
  UNION ALL
  {one('host', 't.source_computer = s.source_computer')}
  UNION ALL
  {one('pair', 't.source_user = s.source_user AND t.destination_computer = s.destination_computer')}
),
cells AS (SELECT kind, population, score, sum(CASE WHEN y THEN 1 ELSE 0 END) AS pos,
                 sum(CASE WHEN y THEN 0 ELSE 1 END) AS neg
          FROM tagged GROUP BY kind, population, score),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY kind, population ORDER BY score DESC) AS tp_ge,
               sum(neg) OVER (PARTITION BY kind, population ORDER BY score DESC) AS fp_ge,
               sum(pos) OVER (PARTITION BY kind, population) AS "P",
               sum(neg) OVER (PARTITION BY kind, population) AS "N" FROM cells),
m AS (SELECT kind, population, max("P") AS P, max("N") AS N,
             sum(neg * (tp_ge - pos + pos / 2.0)) AS auc_sum,
             sum(CASE WHEN pos > 0 THEN pos * (tp_ge / (tp_ge + fp_ge)) END) AS ap_sum
      FROM cum GROUP BY kind, population)
SELECT kind, population, CAST(P + N AS BIGINT) AS events, CAST(P AS BIGINT) AS redteam,
       CASE WHEN P > 0 AND N > 0 THEN auc_sum / (P * N) END AS roc_auc,
       CASE WHEN P > 0 THEN coalesce(ap_sum, 0) / P END AS average_precision
FROM m
"""


UNSEEN_ENTITY_METRICS_SQL = _unseen_metrics_sql()


# ---------------------------------------------------------------------------
# Periods before sampling


def _time_counts(labelled: DataFrame) -> DataFrame:
    """Rows and red-team rows per distinct event time, kept: periods, bounds and class counts follow from them."""
    return sampling.materialise(labelled.groupBy("event_time").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_redteam").alias("redteam")))


def log_period_bounds(times: DataFrame) -> tuple[float | None, float | None, int | None]:
    """(a, b, last): interpolated 0.50 / 0.75 red-team time quantiles and the last red-team time."""
    positives = times.filter("redteam > 0")
    head = positives.agg(F.max("event_time").alias("last"), F.sum("redteam").alias("positives")).first()
    if head["last"] is None:
        return None, None, None
    a, b = splits.interpolated_quantiles(positives, "event_time", [0.5, 0.75], head["positives"], weight="redteam")
    return a, b, int(head["last"])


def log_period(a: float, b: float, last: int) -> Column:
    """The period of ``event_time`` between the bounds of ``log_period_bounds``."""
    t = F.col("event_time")
    return (F.when(t > F.lit(last), F.lit("after")).when(t <= F.lit(a), F.lit("train"))
            .when(t <= F.lit(b), F.lit("validation")).otherwise(F.lit("test")))


def period_before_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, classes and time range of the train / validation / test / after periods of the full log."""
    times = _time_counts(labelled_events(spark, data_dir))
    a, b, last = log_period_bounds(times)
    names = spark.createDataFrame([(p,) for p in PERIODS], "period string")
    if last is None:
        counts = spark.createDataFrame([], "period string, rows bigint, redteam bigint, min_event_time bigint, "
                                           "max_event_time bigint")
    else:
        counts = times.groupBy(log_period(a, b, last).alias("period")).agg(
            F.sum("rows").alias("rows"), F.sum("redteam").alias("redteam"),
            F.min("event_time").alias("min_event_time"), F.max("event_time").alias("max_event_time"))
    j = names.join(counts, "period", "left")
    rows_c = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    red_c = F.coalesce(F.col("redteam"), F.lit(0)).cast("bigint")
    return j.select("period", rows_c.alias("rows"), red_c.alias("redteam"), (rows_c - red_c).alias("normal"),
                    F.col("min_event_time").cast("bigint"), F.col("max_event_time").cast("bigint"))


PERIOD_BEFORE_SAMPLING_SQL = f"""
WITH {LABELLED_CTE},
q AS (SELECT quantile_cont(event_time, 0.5) AS a, quantile_cont(event_time, 0.75) AS b, max(event_time) AS last
      FROM labelled WHERE is_redteam),
p AS (SELECT CASE WHEN event_time > last THEN 'after' WHEN event_time <= a THEN 'train'
                  WHEN event_time <= b THEN 'validation' ELSE 'test' END AS period, is_redteam, event_time
      FROM labelled, q),
names AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test'), ('after')) v(period)),
c AS (SELECT period, count(*) AS rows, count(*) FILTER (WHERE is_redteam) AS redteam,
             min(event_time) AS mn, max(event_time) AS mx FROM p GROUP BY period)
SELECT n.period, CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(coalesce(redteam, 0) AS BIGINT) AS redteam,
       CAST(coalesce(rows, 0) - coalesce(redteam, 0) AS BIGINT) AS normal,
       CAST(mn AS BIGINT) AS min_event_time, CAST(mx AS BIGINT) AS max_event_time
FROM names n LEFT JOIN c USING (period)
"""


def train_period_negative_sample(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                 negative_ratio: int = config.NEGATIVE_RATIO,
                                 max_negatives: int = config.MAX_NEGATIVES, seed: int = config.SEED) -> DataFrame:
    """Sample normal events only inside the training period; validation and test keep every row.

    The rows are written below ``output_dir``, one folder for each period.
    """
    quality.require(negative_ratio >= 1 and max_negatives >= 1, "negative_ratio and max_negatives must be at least 1")
    out = output_dir or config.fresh_work_dir(spark, "period-sample")
    sinks.ensure_distinct_paths(out, tables.table_path(data_dir, tables.AUTH_LOG))
    labelled = labelled_events(spark, data_dir)
    times = _time_counts(labelled)
    a, b, last = log_period_bounds(times)
    quality.require(last is not None, "no event matches a red-team key")
    counts = {r["period"]: r for r in times.groupBy(log_period(a, b, last).alias("period")).agg(
        F.sum("rows").alias("rows"), F.sum("redteam").alias("redteam")).collect()}
    periodised = labelled.withColumn("period", log_period(a, b, last)).filter(F.col("period") != "after")
    train_pos = int(counts["train"]["redteam"])
    train_neg = int(counts["train"]["rows"]) - train_pos
    k, _ = sampling.negative_cap(train_pos, train_neg, negative_ratio, max_negatives)
    cols = AUTH_COLUMNS + ["event_time"]
    sampled_from = (F.col("period") == "train") & ~F.col("is_redteam")
    sampled = sampling.sample_rows(periodised.filter(sampled_from).select(*cols), cols, k, train_neg, seed)
    rows = periodised.filter(~sampled_from).select(*cols, "is_redteam", "period").unionByName(
        sampled.select(*cols, F.lit(False).alias("is_redteam"), F.lit("train").alias("period")))
    label = F.when(F.col("is_redteam"), "redteam").otherwise("normal").alias("redteam")
    sinks.write_table(rows.select("time", *auth_feature_columns(), label, "period"), out, partition_by=["period"])
    rows_in = F.create_map(*[F.lit(x) for p in ("train", "validation", "test")
                             for x in (p, int(counts[p]["rows"]) if p in counts else 0)])
    written = spark.read.parquet(out).groupBy("period").agg(
        F.count(F.lit(1)).alias("rows_out"), F.count_if(F.col("redteam") == "redteam").alias("redteam_out"))
    names = spark.createDataFrame([("train",), ("validation",), ("test",)], "period string")
    n_out, redteam_out = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("rows_out", "redteam_out"))
    return names.join(written, "period", "left").select(
        "period", rows_in[F.col("period")].cast("bigint").alias("rows_in"), n_out.alias("rows_out"),
        redteam_out.alias("redteam_out"), (n_out - redteam_out).alias("normal_out"))


# ---------------------------------------------------------------------------
# Group-disjoint split


def group_disjoint_split(spark: SparkSession, data_dir: str, seed: int = config.SEED) -> DataFrame:
    """Users, events and red-team events per split when each source user goes wholly to one split."""
    labelled = labelled_events(spark, data_dir)
    per_user = labelled.groupBy("source_user").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("is_redteam")).alias("_r"))
    u = seeded_uniform(seed, "source_user")
    split = F.when(u < 0.6, F.lit("train")).when(u < 0.8, F.lit("validation")).otherwise(F.lit("test"))
    agg = per_user.groupBy(split.alias("split")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("_n").alias("events"), F.sum("_r").alias("redteam"))
    names = spark.createDataFrame([("train",), ("validation",), ("test",)], "split string")
    return names.join(agg, "split", "left").select(
        "split", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["users", "events", "redteam"]])
