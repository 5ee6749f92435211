"""Exact ranking and threshold metrics without a single-partition sort of all rows.

Rows are first collapsed into *score cells*: one row per distinct score with
its positive and negative counts (a map-side-combined aggregation).  Every
metric is a function of the cells' cumulative counts from the highest score
down:

* ``tp_ge``, ``fp_ge``: positives / negatives scoring >= the cell's score;
* ROC-AUC = sum(neg x (tp_ge - pos + pos / 2)) / (P x N) (ties count half);
* average precision = sum(pos / P x tp_ge / (tp_ge + fp_ge)) (step sum);
* the confusion matrix at any threshold is a sum over cells.

When a model has few distinct scores (a scorecard or a logistic model on
categorical features has thousands however many rows are scored) the cells
fit in one ordered window.  Otherwise the cells are cut into score ranges by
approximate quantiles (a bounded list of split points), each range gets its
cumulative offset from a table with one row per range, and the running sums
are windows *within* ranges, so no task holds more than a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redscope.config import SINGLE_WINDOW_CELL_LIMIT
from redscope.operators.labeling import fits_in

RANGE_COUNT = 1024


def score_cells(df: DataFrame, score: str, positive: Column | str, by: list[str] | None = None,
                weight: Column | None = None) -> DataFrame:
    """Collapse scored rows to (by..., score, pos, neg); ``positive`` is a boolean column."""
    by = by or []
    pos = F.col(positive) if isinstance(positive, str) else positive
    w = weight if weight is not None else F.lit(1)
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum(F.when(pos, w).otherwise(0)).alias("pos"),
        F.sum(F.when(~pos, w).otherwise(0)).alias("neg"),
    )


def cumulative_cells(cells: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add tp_ge, fp_ge (counts at score >= the cell's score) and the totals P, N per group."""
    by = by or []
    if fits_in(cells, SINGLE_WINDOW_CELL_LIMIT):
        w = Window.partitionBy(*by).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
        wall = Window.partitionBy(*by)
        return (
            cells.withColumn("tp_ge", F.sum("pos").over(w))
            .withColumn("fp_ge", F.sum("neg").over(w))
            .withColumn("P", F.sum("pos").over(wall))
            .withColumn("N", F.sum("neg").over(wall))
        )
    return _cumulative_by_ranges(cells, by)


def _cumulative_by_ranges(cells: DataFrame, by: list[str]) -> DataFrame:
    from pyspark.ml.feature import Bucketizer

    probs = [i / RANGE_COUNT for i in range(1, RANGE_COUNT)]
    splits_row = cells.agg(F.percentile_approx("score", probs, 10 * RANGE_COUNT).alias("q")).collect()[0]
    splits = sorted({float(x) for x in (splits_row["q"] or []) if x == x})
    edges = [float("-inf")] + splits + [float("inf")]
    ranged = Bucketizer(splits=edges, inputCol="score", outputCol="_range", handleInvalid="keep").transform(cells)
    ranged = ranged.withColumn("_range", F.col("_range").cast("int"))
    totals = ranged.groupBy(*by, "_range").agg(F.sum("pos").alias("_rp"), F.sum("neg").alias("_rn"))
    # Offsets: counts in strictly higher ranges; the table has at most RANGE_COUNT + 1 rows per group.
    above = Window.partitionBy(*by).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    wall = Window.partitionBy(*by)
    offsets = (
        totals.withColumn("_op", F.coalesce(F.sum("_rp").over(above), F.lit(0)))
        .withColumn("_on", F.coalesce(F.sum("_rn").over(above), F.lit(0)))
        .withColumn("P", F.sum("_rp").over(wall))
        .withColumn("N", F.sum("_rn").over(wall))
        .select(*by, "_range", "_op", "_on", "P", "N")
    )
    joined = ranged.join(F.broadcast(offsets) if not by else offsets, [*by, "_range"])
    w = Window.partitionBy(*by, "_range").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        joined.withColumn("tp_ge", F.col("_op") + F.sum("pos").over(w))
        .withColumn("fp_ge", F.col("_on") + F.sum("neg").over(w))
        .drop("_range", "_op", "_on")
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den, or 0.0 on a zero denominator."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def ranking_summary(cum: DataFrame, by: list[str] | None = None) -> DataFrame:
    """positives, negatives, roc_auc (null unless both classes) and average_precision (null without positives)."""
    by = by or []
    P = F.first("P")
    N = F.first("N")
    auc_sum = F.sum(F.col("neg") * (F.col("tp_ge") - F.col("pos") + F.col("pos") / F.lit(2.0)))
    ap_sum = F.sum(F.when(F.col("pos") > 0, F.col("pos") * (F.col("tp_ge") / (F.col("tp_ge") + F.col("fp_ge")))))
    agg = cum.groupBy(*by).agg(
        P.alias("positives"), N.alias("negatives"), auc_sum.alias("_auc"), ap_sum.alias("_ap")
    )
    return agg.select(
        *by,
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_auc") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))).alias("roc_auc"),
        F.when(F.col("positives") > 0, F.coalesce(F.col("_ap"), F.lit(0.0)) / F.col("positives").cast("double"))
        .alias("average_precision"),
    )


def confusion_from_cells(cells: DataFrame, threshold: Column | float, by: list[str] | None = None) -> DataFrame:
    """tp, fp, fn, tn at ``score >= threshold`` (NaN scores count as negative predictions)."""
    by = by or []
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    flagged = ~F.isnan("score") & (F.col("score") >= t)
    return cells.groupBy(*by).agg(
        F.sum(F.when(flagged, F.col("pos")).otherwise(0)).cast("bigint").alias("true_positives"),
        F.sum(F.when(flagged, F.col("neg")).otherwise(0)).cast("bigint").alias("false_positives"),
        F.sum(F.when(~flagged, F.col("pos")).otherwise(0)).cast("bigint").alias("false_negatives"),
        F.sum(F.when(~flagged, F.col("neg")).otherwise(0)).cast("bigint").alias("true_negatives"),
    )


def rates(tp: str = "true_positives", fp: str = "false_positives", fn: str = "false_negatives",
          tn: str = "true_negatives") -> dict[str, Column]:
    """Class rates from confusion counts; every zero denominator gives 0.0."""
    tp_, fp_, fn_, tn_ = F.col(tp), F.col(fp), F.col(fn), F.col(tn)
    precision = _ratio(tp_, tp_ + fp_)
    recall = _ratio(tp_, tp_ + fn_)
    f1 = F.when(precision + recall == 0, F.lit(0.0)).otherwise(F.lit(2.0) * precision * recall / (precision + recall))
    normal_precision = _ratio(tn_, tn_ + fn_)
    normal_recall = _ratio(tn_, tn_ + fp_)
    normal_f1 = F.when(normal_precision + normal_recall == 0, F.lit(0.0)).otherwise(
        F.lit(2.0) * normal_precision * normal_recall / (normal_precision + normal_recall)
    )
    return {
        "precision": precision,
        "recall": recall,
        "f1": f1,
        "normal_precision": normal_precision,
        "normal_recall": normal_recall,
        "normal_f1": normal_f1,
        "false_positive_rate": _ratio(fp_, fp_ + tn_),
        "accuracy": _ratio(tp_ + tn_, tp_ + fp_ + fn_ + tn_),
    }


def metric_bundle(cells: DataFrame, threshold: float, by: list[str] | None = None) -> DataFrame:
    """The thirteen-field evaluation record at one threshold, per group."""
    by = by or []
    summary = ranking_summary(cumulative_cells(cells, by), by)
    conf = confusion_from_cells(cells, threshold, by)
    joined = summary.join(conf, by, "inner") if by else _single(summary, conf)
    r = rates()
    return joined.select(
        *by,
        F.lit(float(threshold)).alias("threshold"),
        "roc_auc",
        "average_precision",
        r["precision"].alias("redteam_precision"),
        r["recall"].alias("redteam_recall"),
        r["f1"].alias("redteam_f1"),
        r["normal_precision"].alias("normal_precision"),
        r["normal_recall"].alias("normal_recall"),
        r["false_positive_rate"].alias("false_positive_rate"),
        "true_positives",
        "false_positives",
        "false_negatives",
        "true_negatives",
    )


def _single(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two one-row aggregates side by side (joined on a constant key)."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")


def operating_curve(cum: DataFrame, by: list[str] | None = None) -> DataFrame:
    """threshold, tp, fp, precision, recall, false_positive_rate at every distinct score."""
    by = by or []
    return cum.select(
        *by,
        F.col("score").alias("threshold"),
        F.col("tp_ge").cast("bigint").alias("tp"),
        F.col("fp_ge").cast("bigint").alias("fp"),
        _ratio(F.col("tp_ge"), F.col("tp_ge") + F.col("fp_ge")).alias("precision"),
        _ratio(F.col("tp_ge"), F.col("P")).alias("recall"),
        _ratio(F.col("fp_ge"), F.col("N")).alias("false_positive_rate"),
    )


def threshold_for_recall(cum: DataFrame, target_recall: float) -> DataFrame:
    """Highest distinct score whose recall at ``score >= s`` reaches the target (one row)."""
    if not (0.0 < target_recall <= 1.0):
        raise ValueError("target_recall must be in (0, 1]")
    ok = cum.filter((F.col("P") > 0) & (F.col("tp_ge").cast("double") / F.col("P").cast("double") >= F.lit(target_recall)))
    best = ok.agg(F.max_by(F.struct("score", "tp_ge", "fp_ge", "P"), F.col("score")).alias("b"))
    return best.select(
        F.lit(float(target_recall)).alias("target_recall"),
        F.col("b.score").alias("selected_threshold"),
        (F.col("b.tp_ge").cast("double") / F.col("b.P").cast("double")).alias("achieved_recall"),
        (F.col("b.tp_ge") + F.col("b.fp_ge")).cast("bigint").alias("flagged_rows"),
    )


def binned_cells(df: DataFrame, score: str, positive: Column | str, bins: int = 1024) -> DataFrame:
    """Cells over fixed score bins b = min(floor(s x bins), bins - 1); rows in a bin count as tied."""
    pos = F.col(positive) if isinstance(positive, str) else positive
    b = F.least(F.floor(F.col(score) * F.lit(bins)), F.lit(bins - 1)).cast("double")
    return df.groupBy(b.alias("score")).agg(
        F.sum(F.when(pos, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(~pos, 1).otherwise(0)).alias("neg"),
    )


def numbered(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``df`` with its rows numbered from 1 in the given order, which must be total.

    Rows are sorted in ranges of the order; a table with one row per range
    tells each of them how many rows come before.
    """
    from redscope.operators.sampling import materialise

    placed = materialise(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_row", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.col("_row") - F.shiftleft("_range", 33)
    return placed.join(offsets, "_range").withColumn(name, F.col("_before") + inside + 1).drop("_row", "_range", "_before")
