"""Jobs over a prepared, labelled training sample (``auth_sample``).

Class balance, standardisation constants, one-hot vocabulary, entry gates,
chronological and time-span splits and the seeded stratified holdout.  The
``*_SQL`` constants restate each result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redscope import config
from redscope.functions.missing import finite_time, is_missing
from redscope.operators import quality, sampling, splits
from redscope.plans import auth_log as log_jobs
from redscope.plans.sql_fragments import LABELLED_CTE, SAMPLE_CTE, missing_sql
from redscope.schemas import AUTH_CATEGORICAL, AUTH_FEATURES, AUTH_NUMERIC, AUTH_SAMPLE_COLUMNS
from redscope.sources import sinks, tables

CLASSES = ["redteam", "normal"]
WINDOWS = ["train", "validation", "test"]


def labelled_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rows whose class is exactly 'redteam' or 'normal', with y (positive) and t (finite time or null)."""
    s = tables.auth_sample(spark, data_dir)
    return s.filter(F.col("redteam").isin(CLASSES)).withColumn("y", F.col("redteam") == "redteam").withColumn(
        "t", finite_time("time")
    )


# ---------------------------------------------------------------------------
# Class balance and model constants


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class (both classes always present) plus a 'total' row."""
    s = tables.auth_sample(spark, data_dir)
    row = s.agg(
        F.count_if(F.col("redteam") == "redteam").alias("redteam"),
        F.count_if(F.col("redteam") == "normal").alias("normal"),
        F.count(F.lit(1)).alias("total"),
    )
    return row.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("class"), F.col(n).cast("bigint").alias("rows")) for n in ["redteam", "normal", "total"]]
            )
        ).alias("r")
    ).select("r.class", "r.rows")


CLASS_COUNTS_SQL = """
SELECT 'redteam' AS class, CAST(count(*) FILTER (WHERE redteam = 'redteam') AS BIGINT) AS rows FROM auth_sample
UNION ALL SELECT 'normal', CAST(count(*) FILTER (WHERE redteam = 'normal') AS BIGINT) FROM auth_sample
UNION ALL SELECT 'total', count(*) FROM auth_sample
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights n / (2 x class rows) for each class present."""
    s = labelled_sample(spark, data_dir)
    counts = s.groupBy(F.col("redteam").alias("class")).agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        "class",
        F.col("rows").cast("bigint"),
        (n.cast("double") / (F.lit(2.0) * F.col("rows"))).alias("weight"),
    )


CLASS_WEIGHTS_SQL = f"""
WITH {SAMPLE_CTE}
SELECT redteam AS class, count(*) AS rows,
       (SELECT count(*) FROM sample)::DOUBLE / (2.0 * count(*)) AS weight
FROM sample GROUP BY redteam
"""


def scaler_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of each numeric feature (booleans as 1/0)."""
    s = tables.auth_sample(spark, data_dir)
    complete = s.filter(F.col("hour_of_day").isNotNull() & F.col("machine_account").isNotNull()
                        & F.col("same_computer").isNotNull())
    aggs = []
    for c in AUTH_NUMERIC:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__std")]
    row = complete.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col("rows").cast("bigint").alias("rows"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.when(F.col(f"{c}__std") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__std")).alias("scale"),
        )
        for c in AUTH_NUMERIC
    ]
    return row.select(F.explode(F.array(*structs)).alias("m")).select("m.*")


SCALER_MOMENTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, count(*) AS rows, avg(CAST({c} AS DOUBLE)) AS mean,
       stddev_pop(CAST({c} AS DOUBLE)) AS std,
       CASE WHEN stddev_pop(CAST({c} AS DOUBLE)) = 0 THEN 1.0 ELSE stddev_pop(CAST({c} AS DOUBLE)) END AS scale
FROM auth_sample WHERE hour_of_day IS NOT NULL AND machine_account IS NOT NULL AND same_computer IS NOT NULL"""
    for c in AUTH_NUMERIC
)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct categories of each categorical feature (null is not a category)."""
    s = tables.auth_sample(spark, data_dir)
    # One pass: stack (feature, value), de-duplicate per feature, then collect the
    # bounded per-feature vocabulary.
    stacked = s.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in AUTH_CATEGORICAL])).alias("p")
    ).select("p.feature", "p.value").filter(F.col("value").isNotNull()).distinct()
    vocab = stacked.groupBy("feature").agg(F.sort_array(F.collect_list("value")).alias("categories"))
    return vocab.select("feature", "categories", F.size("categories").cast("int").alias("n_categories"))


CATEGORY_VOCABULARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, list_sort(list(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL)) AS categories,
       CAST(count(DISTINCT {c}) AS INTEGER) AS n_categories FROM auth_sample"""
    for c in AUTH_CATEGORICAL
)


# ---------------------------------------------------------------------------
# Gates


def sample_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry-gate counters of the prepared-sample jobs with a pass/fail verdict."""
    s = tables.auth_sample(spark, data_dir)
    feature_missing = F.lit(False)
    for c in AUTH_FEATURES:
        feature_missing = feature_missing | (is_missing(c) if c in AUTH_CATEGORICAL else F.col(c).isNull())
    label_missing = is_missing("redteam")
    unexpected = F.when(~label_missing & ~F.col("redteam").isin(CLASSES), F.col("redteam"))
    row = s.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(feature_missing).alias("missing_features"),
        F.count_if(label_missing).alias("missing_label"),
        F.sort_array(F.collect_set(unexpected)).alias("unexpected_labels"),
        F.count_if(F.col("redteam") == "redteam").alias("redteam_rows"),
        F.count_if(F.col("redteam") == "normal").alias("normal_rows"),
        F.count_if(finite_time("time").isNull()).alias("bad_time"),
    )
    passes = (
        (F.col("rows") > 0)
        & (F.col("missing_features") == 0)
        & (F.col("missing_label") == 0)
        & (F.size("unexpected_labels") == 0)
        & (F.col("bad_time") == 0)
        & (F.col("redteam_rows") >= 2)
        & (F.col("normal_rows") >= 2)
    )
    return row.select(
        F.col("rows").cast("bigint"),
        F.col("missing_features").cast("bigint"),
        F.col("missing_label").cast("bigint"),
        "unexpected_labels",
        F.col("redteam_rows").cast("bigint"),
        F.col("normal_rows").cast("bigint"),
        F.col("bad_time").cast("bigint"),
        passes.alias("passes"),
    )


def _sample_gates_sql() -> str:
    feat = " OR ".join(missing_sql(c) if c in AUTH_CATEGORICAL else f"{c} IS NULL" for c in AUTH_FEATURES)
    return f"""
WITH g AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE {feat}) AS missing_features,
         count(*) FILTER (WHERE {missing_sql('redteam')}) AS missing_label,
         coalesce(list_sort(list(DISTINCT redteam) FILTER (WHERE NOT {missing_sql('redteam')}
                             AND redteam NOT IN ('redteam', 'normal'))), []::VARCHAR[]) AS unexpected_labels,
         count(*) FILTER (WHERE redteam = 'redteam') AS redteam_rows,
         count(*) FILTER (WHERE redteam = 'normal') AS normal_rows,
         count(*) FILTER (WHERE NOT coalesce(isfinite(TRY_CAST(trim(time) AS DOUBLE)), false)) AS bad_time
  FROM auth_sample)
SELECT rows, missing_features, missing_label, unexpected_labels, redteam_rows, normal_rows, bad_time,
       rows > 0 AND missing_features = 0 AND missing_label = 0 AND len(unexpected_labels) = 0 AND bad_time = 0
       AND redteam_rows >= 2 AND normal_rows >= 2 AS passes
FROM g
"""


SAMPLE_QUALITY_GATES_SQL = _sample_gates_sql()


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that exactly repeat an earlier row over all columns (nulls equal)."""
    return quality.duplicate_row_counts(tables.auth_sample(spark, data_dir))


DUPLICATE_ROW_COUNT_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM auth_sample)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM auth_sample)) AS duplicate_rows
FROM auth_sample
"""


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks that a prepared sample agrees with the raw-log preparation counts."""
    log = log_jobs._match_totals(spark, data_dir)
    s = tables.auth_sample(spark, data_dir).agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.count_if(F.col("redteam") == "redteam").alias("sample_redteam"),
    )
    row = log.withColumn("_one", F.lit(1)).join(s.withColumn("_one", F.lit(1)), "_one")
    return row.select(
        "scanned",
        "matched",
        F.col("sample_rows").cast("bigint"),
        F.col("sample_redteam").cast("bigint"),
        (F.col("scanned") >= 1).alias("scanned_positive"),
        ((F.col("matched") > 0) & (F.col("matched") < F.col("scanned"))).alias("matched_in_range"),
        (F.col("sample_redteam") == F.col("matched")).alias("redteam_agrees"),
        (F.col("sample_rows") <= F.col("scanned")).alias("sample_fits"),
        (F.col("matched") >= 1).alias("any_match"),
    )


COUNT_RECONCILIATION_SQL = f"""
WITH {LABELLED_CTE},
l AS (SELECT CAST(count(*) AS BIGINT) AS scanned, CAST(count(*) FILTER (WHERE is_redteam) AS BIGINT) AS matched
      FROM labelled),
s AS (SELECT CAST(count(*) AS BIGINT) AS sample_rows,
             CAST(count(*) FILTER (WHERE redteam = 'redteam') AS BIGINT) AS sample_redteam FROM auth_sample)
SELECT scanned, matched, sample_rows, sample_redteam, scanned >= 1 AS scanned_positive,
       matched > 0 AND matched < scanned AS matched_in_range, sample_redteam = matched AS redteam_agrees,
       sample_rows <= scanned AS sample_fits, matched >= 1 AS any_match
FROM l, s
"""


def sample_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the sample against the natural prevalence of the log."""
    log = log_jobs._match_totals(spark, data_dir)
    s = labelled_sample(spark, data_dir).agg(
        F.count_if(F.col("y")).alias("sample_redteam"),
        F.count_if(~F.col("y")).alias("sample_normal"),
    )
    row = s.withColumn("_one", F.lit(1)).join(log.withColumn("_one", F.lit(1)), "_one")
    total = F.col("sample_redteam") + F.col("sample_normal")
    return row.select(
        F.col("sample_redteam").cast("bigint"),
        F.col("sample_normal").cast("bigint"),
        F.when(total > 0, F.col("sample_redteam") / total).alias("sample_prevalence"),
        F.when(F.col("sample_redteam") > 0, F.col("sample_normal") / F.col("sample_redteam")).alias(
            "negative_to_positive_ratio"
        ),
        F.col("scanned").alias("log_scanned"),
        F.col("matched").alias("log_matched"),
        F.when(F.col("scanned") > 0, F.col("matched") / F.col("scanned")).alias("natural_prevalence"),
    )


SAMPLE_PREVALENCE_SQL = f"""
WITH {LABELLED_CTE}, {SAMPLE_CTE},
l AS (SELECT CAST(count(*) AS BIGINT) AS scanned, CAST(count(*) FILTER (WHERE is_redteam) AS BIGINT) AS matched
      FROM labelled),
s AS (SELECT CAST(count(*) FILTER (WHERE y) AS BIGINT) AS r, CAST(count(*) FILTER (WHERE NOT y) AS BIGINT) AS n
      FROM sample)
SELECT r AS sample_redteam, n AS sample_normal, CASE WHEN r + n > 0 THEN r / (r + n) END AS sample_prevalence,
       CASE WHEN r > 0 THEN n / r END AS negative_to_positive_ratio, scanned AS log_scanned, matched AS log_matched,
       CASE WHEN scanned > 0 THEN matched / scanned END AS natural_prevalence
FROM s, l
"""


# ---------------------------------------------------------------------------
# Chronological windows


def time_bounds(spark: SparkSession, data_dir: str) -> dict:
    """Scalars of the labelled period: last red-team time, counts and the 0.50 / 0.75 red-team time quantiles."""
    s = labelled_sample(spark, data_dir).filter(F.col("t").isNotNull())
    head = s.agg(
        F.max(F.when(F.col("y"), F.col("t"))).alias("last"),
        F.count_if(F.col("y")).alias("positives"),
        F.count_distinct(F.when(F.col("y"), F.col("t"))).alias("distinct_times"),
    ).collect()[0]
    last = head["last"]
    out = {"last": last, "positives": head["positives"], "distinct_times": head["distinct_times"]}
    if last is None:
        out.update(labelled_rows=0, a=None, b=None)
        return out
    out["labelled_rows"] = s.filter(F.col("t") <= F.lit(last)).count()
    a, b = splits.interpolated_quantiles(s.filter(F.col("y")), "t", [0.5, 0.75], head["positives"])
    out.update(a=a, b=b)
    return out


def positive_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest red-team time, labelled-period size and the 0.50 / 0.75 red-team time quantiles."""
    b = time_bounds(spark, data_dir)
    schema = "last_redteam_time double, labelled_rows bigint, distinct_redteam_times bigint, p50 double, p75 double"
    return spark.createDataFrame(
        [(b["last"], int(b["labelled_rows"]), int(b["distinct_times"]), b["a"], b["b"])], schema
    )


POSITIVE_TIME_QUANTILES_SQL = f"""
WITH {SAMPLE_CTE},
f AS (SELECT * FROM sample WHERE t IS NOT NULL),
p AS (SELECT max(t) AS last, count(DISTINCT t) AS d, quantile_cont(t, 0.5) AS p50, quantile_cont(t, 0.75) AS p75
      FROM f WHERE y)
SELECT last AS last_redteam_time, CAST((SELECT count(*) FROM f WHERE t <= p.last) AS BIGINT) AS labelled_rows,
       CAST(d AS BIGINT) AS distinct_redteam_times, p50, p75
FROM p
"""


def chronological_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled-period row with its train / validation / test window."""
    b = time_bounds(spark, data_dir)
    s = labelled_sample(spark, data_dir).filter(F.col("t").isNotNull())
    if b["last"] is None:
        return s.select(*AUTH_SAMPLE_COLUMNS, "t", F.lit(None).cast("string").alias("window")).limit(0)
    kept = s.filter(F.col("t") <= F.lit(b["last"]))
    return kept.select(*AUTH_SAMPLE_COLUMNS, "t", splits.window_label(F.col("t"), b["a"], b["b"]).alias("window"))


CHRONO_CTE = f"""{SAMPLE_CTE},
f AS (SELECT * FROM sample WHERE t IS NOT NULL),
p AS (SELECT max(t) AS last, quantile_cont(t, 0.5) AS a, quantile_cont(t, 0.75) AS b FROM f WHERE y),
w AS (SELECT f.*, CASE WHEN t <= p.a THEN 'train' WHEN t <= p.b THEN 'validation' ELSE 'test' END AS "window"
      FROM f, p WHERE t <= p.last)"""

CHRONOLOGICAL_WINDOWS_SQL = f"""
WITH {CHRONO_CTE}
SELECT {", ".join(AUTH_SAMPLE_COLUMNS)}, t, "window" FROM w
"""


def window_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-window counts and time bounds, with whether threshold tuning may run."""
    b = time_bounds(spark, data_dir)
    rows = chronological_windows(spark, data_dir)
    counts = rows.groupBy("window").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("redteam") == "redteam").alias("redteam"),
        F.min("t").alias("min_time"),
        F.max("t").alias("max_time"),
    )
    names = spark.createDataFrame(
        [("train", None, b["a"]), ("validation", b["a"], b["b"]), ("test", b["b"], None)],
        "window string, lower_bound double, upper_bound double",
    )
    enough_times = int(b["distinct_times"] or 0) >= 3
    j = names.join(counts, "window", "left")
    rows_c = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    red_c = F.coalesce(F.col("redteam"), F.lit(0)).cast("bigint")
    return j.select(
        "window",
        rows_c.alias("rows"),
        red_c.alias("redteam"),
        (rows_c - red_c).alias("normal"),
        "min_time",
        "max_time",
        "lower_bound",
        "upper_bound",
        ((red_c >= 2) & ((rows_c - red_c) >= 2) & F.lit(enough_times)).alias("feasible"),
    )


WINDOW_FEASIBILITY_SQL = f"""
WITH {CHRONO_CTE},
names AS (SELECT * FROM (VALUES ('train', 1), ('validation', 2), ('test', 3)) v(name, k)),
c AS (SELECT "window", count(*) AS rows, count(*) FILTER (WHERE y) AS redteam, min(t) AS min_time, max(t) AS max_time
      FROM w GROUP BY "window"),
d AS (SELECT count(DISTINCT t) AS dt FROM f WHERE y)
SELECT n.name AS "window", CAST(coalesce(c.rows, 0) AS BIGINT) AS rows, CAST(coalesce(c.redteam, 0) AS BIGINT) AS redteam,
       CAST(coalesce(c.rows, 0) - coalesce(c.redteam, 0) AS BIGINT) AS normal, c.min_time, c.max_time,
       CASE n.name WHEN 'train' THEN NULL WHEN 'validation' THEN p.a ELSE p.b END AS lower_bound,
       CASE n.name WHEN 'train' THEN p.a WHEN 'validation' THEN p.b ELSE NULL END AS upper_bound,
       coalesce(c.redteam, 0) >= 2 AND coalesce(c.rows, 0) - coalesce(c.redteam, 0) >= 2 AND d.dt >= 3 AS feasible
FROM names n LEFT JOIN c ON c."window" = n.name, p, d
"""


# ---------------------------------------------------------------------------
# Time-span split


def span_bounds(spark: SparkSession, data_dir: str) -> tuple[float | None, float | None]:
    s = labelled_sample(spark, data_dir).filter(F.col("t").isNotNull())
    r = s.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).collect()[0]
    if r["lo"] is None:
        return None, None
    lo, hi = float(r["lo"]), float(r["hi"])
    span = hi - lo
    return lo + 0.6 * span, lo + 0.8 * span


def span_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and classes per 60/20/20 time-span period, all three periods always present."""
    first, second = span_bounds(spark, data_dir)
    s = labelled_sample(spark, data_dir).filter(F.col("t").isNotNull())
    names = spark.createDataFrame(
        [("train", None, first), ("validation", first, second), ("test", second, None)],
        "split string, lower_bound double, upper_bound double",
    )
    if first is None:
        counts = spark.createDataFrame([], "split string, rows bigint, redteam bigint")
    else:
        counts = s.groupBy(splits.window_label(F.col("t"), first, second).alias("split")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("y")).alias("redteam")
        )
    j = names.join(counts, "split", "left")
    rows_c = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    red_c = F.coalesce(F.col("redteam"), F.lit(0)).cast("bigint")
    return j.select("split", rows_c.alias("rows"), red_c.alias("redteam"), (rows_c - red_c).alias("normal"),
                    "lower_bound", "upper_bound")


SPAN_CTE = f"""{SAMPLE_CTE},
f AS (SELECT * FROM sample WHERE t IS NOT NULL),
b AS (SELECT min(t) + 0.6 * (max(t) - min(t)) AS x, min(t) + 0.8 * (max(t) - min(t)) AS z FROM f),
names AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) v(name)),
c AS (SELECT CASE WHEN t <= b.x THEN 'train' WHEN t <= b.z THEN 'validation' ELSE 'test' END AS split,
             count(*) AS rows, count(*) FILTER (WHERE y) AS redteam FROM f, b GROUP BY 1)"""

SPAN_SPLIT_COUNTS_SQL = f"""
WITH {SPAN_CTE}
SELECT n.name AS split, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows, CAST(coalesce(c.redteam, 0) AS BIGINT) AS redteam,
       CAST(coalesce(c.rows, 0) - coalesce(c.redteam, 0) AS BIGINT) AS normal,
       CASE n.name WHEN 'train' THEN NULL WHEN 'validation' THEN b.x ELSE b.z END AS lower_bound,
       CASE n.name WHEN 'train' THEN b.x WHEN 'validation' THEN b.z ELSE NULL END AS upper_bound
FROM names n LEFT JOIN c ON c.split = n.name, b
"""

NO_LATER_POSITIVES = "not_selected_no_later_positives"
TUNE_ON_WINDOWS = "not_selected_tune_on_chronological_windows"


def threshold_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The no-threshold status the audit records, derived from the span-split counts."""
    counts = span_split_counts(spark, data_dir)
    row = counts.agg(
        F.sum(F.when(F.col("split") == "validation", F.col("redteam")).otherwise(0)).alias("v"),
        F.sum(F.when(F.col("split") == "test", F.col("redteam")).otherwise(0)).alias("t"),
    )
    return row.select(
        F.lit(None).cast("double").alias("selected_threshold"),
        F.col("v").cast("bigint").alias("validation_redteam"),
        F.col("t").cast("bigint").alias("test_redteam"),
        F.when((F.col("v") == 0) & (F.col("t") == 0), F.lit(NO_LATER_POSITIVES)).otherwise(F.lit(TUNE_ON_WINDOWS))
        .alias("status"),
    )


THRESHOLD_STATUS_SQL = f"""
WITH {SPAN_CTE},
r AS (SELECT coalesce(sum(redteam) FILTER (WHERE split = 'validation'), 0) AS v,
             coalesce(sum(redteam) FILTER (WHERE split = 'test'), 0) AS t FROM c)
SELECT CAST(NULL AS DOUBLE) AS selected_threshold, CAST(v AS BIGINT) AS validation_redteam, CAST(t AS BIGINT) AS test_redteam,
       CASE WHEN v = 0 AND t = 0 THEN '{NO_LATER_POSITIVES}' ELSE '{TUNE_ON_WINDOWS}' END AS status
FROM r
"""


# ---------------------------------------------------------------------------
# Stratified holdout


def _quotas(sample: DataFrame, fraction: float) -> DataFrame:
    counts = sample.groupBy(F.col("redteam")).agg(F.count(F.lit(1)).alias("rows"))
    return sampling.largest_remainder_quotas(counts, "redteam", fraction, CLASSES)


def stratified_split_counts(spark: SparkSession, data_dir: str, fraction: float = config.TEST_FRACTION) -> DataFrame:
    """Per-class test quotas of the stratified holdout, with feasibility."""
    s = labelled_sample(spark, data_dir)
    q = _quotas(s, fraction)
    wall = Window.partitionBy()
    feasible = (
        (F.col("test_total") >= 2)
        & (F.col("n") - F.col("test_total") >= 2)
        & (F.min("rows").over(wall) >= 2)
        & (F.count(F.lit(1)).over(wall) == 2)
    )
    return q.select(
        F.col("redteam").alias("class"),
        F.col("rows").cast("bigint"),
        F.col("quota").alias("test_rows"),
        (F.col("rows") - F.col("quota")).cast("bigint").alias("train_rows"),
        feasible.alias("feasible"),
    )


STRATIFIED_SPLIT_COUNTS_SQL = f"""
WITH {SAMPLE_CTE},
c AS (SELECT redteam AS class, count(*) AS rows FROM sample GROUP BY redteam),
n AS (SELECT sum(rows) AS n, CAST(ceil(sum(rows) * 0.25) AS BIGINT) AS tt, min(rows) AS mn, count(*) AS k FROM c),
q AS (SELECT c.*, n.*, (tt * rows) // n AS fl, (tt * rows) % n AS rem FROM c, n),
r AS (SELECT q.*, tt - sum(fl) OVER () AS short,
             row_number() OVER (ORDER BY rem DESC, CASE class WHEN 'redteam' THEN 0 ELSE 1 END) AS rk FROM q)
SELECT class, CAST(rows AS BIGINT) AS rows, CAST(fl + CASE WHEN rk <= short THEN 1 ELSE 0 END AS BIGINT) AS test_rows,
       CAST(rows - fl - CASE WHEN rk <= short THEN 1 ELSE 0 END AS BIGINT) AS train_rows,
       tt >= 2 AND n - tt >= 2 AND mn >= 2 AND k = 2 AS feasible
FROM r
"""


def stratified_split(sample: DataFrame, fraction: float = config.TEST_FRACTION, seed: int = config.SEED) -> DataFrame:
    """Tag every labelled sample row 'train' or 'test'; per class exactly its quota goes to test."""
    return sampling.stratified_assign(sample, list(AUTH_SAMPLE_COLUMNS), "redteam", CLASSES, fraction, seed)


def stratified_split_assignment(spark: SparkSession, data_dir: str, fraction: float = config.TEST_FRACTION,
                                seed: int = config.SEED) -> DataFrame:
    """Every labelled sample row once with its seeded stratified 'train' / 'test' tag."""
    s = labelled_sample(spark, data_dir).select(*AUTH_SAMPLE_COLUMNS)
    return stratified_split(s, fraction, seed)


# ---------------------------------------------------------------------------
# Experiment record

FEATURE_LIST = list(AUTH_FEATURES)


def experiment_config(spark: SparkSession, data_dir: str, experiment: str = "auth_sample_audit",
                      output_dir: str | None = None) -> DataFrame:
    """Write the record of the audit experiment as a JSON document below ``output_dir`` and return it."""
    record = experiment_record(spark, data_dir, experiment)
    path = f"{output_dir or config.fresh_work_dir(spark, 'experiment')}/experiment_config"
    sinks.write_document(record, path)
    return spark.read.schema(record.schema).json(path)


def experiment_record(spark: SparkSession, data_dir: str, experiment: str) -> DataFrame:
    """One row: the audit experiment's settings and sample facts."""
    s = tables.auth_sample(spark, data_dir).agg(
        F.count_if(F.col("redteam") == "normal").alias("n"),
        F.count_if(F.col("redteam") == "redteam").alias("r"),
    )
    return s.select(
        F.lit(experiment).alias("experiment"),
        F.lit(config.SEED).cast("bigint").alias("random_seed"),
        F.lit("stratified random 75/25; diagnostic only").alias("split"),
        F.when(F.col("r") > 0, F.col("n") / F.col("r")).alias("sampled_negative_to_positive_ratio"),
        F.array(*[F.lit(f) for f in FEATURE_LIST]).alias("features"),
        F.lit(config.DEFAULT_THRESHOLD).alias("threshold"),
        F.lit("legacy default; not validated for operations").alias("threshold_status"),
        F.lit("none").alias("calibration"),
    )


EXPERIMENT_CONFIG_SQL = f"""
SELECT 'auth_sample_audit' AS experiment, CAST({config.SEED} AS BIGINT) AS random_seed,
       'stratified random 75/25; diagnostic only' AS split,
       CASE WHEN count(*) FILTER (WHERE redteam = 'redteam') > 0 THEN
            count(*) FILTER (WHERE redteam = 'normal') / count(*) FILTER (WHERE redteam = 'redteam') END
         AS sampled_negative_to_positive_ratio,
       {'[' + ', '.join(repr(f) for f in FEATURE_LIST) + ']'} AS features,
       {config.DEFAULT_THRESHOLD} AS threshold, 'legacy default; not validated for operations' AS threshold_status,
       'none' AS calibration
FROM auth_sample
"""
