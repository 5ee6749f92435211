"""Reproducible sampling and stratified holdouts that do not depend on partitioning.

Tables such as a raw log carry no row id and may repeat a row exactly, yet a
draw must be uniform over row *occurrences*.  Identical rows are therefore
grouped (a map-side-combined aggregation, so a row repeated a billion times is
no hot spot), and each group is expanded back into indexed occurrences
0..m-1.  Every occurrence gets the seeded uniform ``hash(seed, content,
index)``, so the draw is a function of the data alone: the same rows come out
for any partition count, file split or row order.

A fixed-size sample that is a small share of its table shuffles only the
128-bit content keys to count copies, and joins the few selected keys back to
fetch their rows (``sample_rows``).

Selections of the ``k`` smallest uniforms never sort the whole table:

* small ``k`` (a sample): a threshold that keeps about ``k`` occurrences is
  derived from the known total, the few candidates are checkpointed, and only
  they are ordered;
* large per-group ``k`` (a 25 % holdout): the exact cut-off is located with two
  rounds of fixed-size histograms over the uniform, then ranked among the
  handful of rows in the final bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redscope.config import BROADCAST_ROW_LIMIT, ensure_checkpoint_dir
from redscope.functions.hashing import content_key, seeded_uniform

# Occurrence groups larger than this are expanded in chunks spread over tasks.
EXPAND_CHUNK = 1_000_000
# Histogram resolution of one refinement round of the exact cut-off search.
HISTOGRAM_BITS = 16
# A fixed-size sample shuffles content keys only when its table holds at least
# this many rows per picked row; a larger share groups the rows directly.
KEY_PATH_ROWS_PER_PICK = 100


def expand_copies(grouped: DataFrame) -> DataFrame:
    """Expand rows carrying a copy count ``_m`` into indexed occurrences ``_occ`` 0..m-1 (``_m`` dropped)."""
    small = grouped.filter(F.col("_m") <= EXPAND_CHUNK).withColumn(
        "_occ", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_m") - 1))
    )
    # A hot group is cut into chunks first, the chunks are spread over tasks,
    # and only then is each chunk expanded, so no task materialises the group.
    big = (
        grouped.filter(F.col("_m") > EXPAND_CHUNK)
        .withColumn(
            "_chunk",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("_m") / F.lit(EXPAND_CHUNK)) - 1)),
        )
        .repartition("_h1", "_chunk")
        .withColumn(
            "_occ",
            F.explode(
                F.sequence(
                    F.col("_chunk") * EXPAND_CHUNK,
                    F.least(F.col("_m"), (F.col("_chunk") + 1) * EXPAND_CHUNK) - 1,
                )
            ),
        )
        .drop("_chunk")
    )
    return small.unionByName(big).drop("_m")


def occurrences(df: DataFrame, cols: list[str], seed: int, extra_group_cols: list[str] | None = None) -> DataFrame:
    """One row per occurrence of each distinct row over ``cols`` with its seeded uniform.

    Output columns: ``cols``, ``_h1``, ``_h2`` (128-bit content key),
    ``_occ`` (index among identical copies) and ``_u`` (uniform in (0, 1)).
    """
    group_cols = list(cols) + [c for c in (extra_group_cols or []) if c not in cols]
    keyed = df.select(*[F.col(c) for c in group_cols], *content_key(cols))
    grouped = keyed.groupBy(*group_cols, "_h1", "_h2").agg(F.count(F.lit(1)).alias("_m"))
    return expand_copies(grouped).withColumn("_u", seeded_uniform(seed, "_h1", "_h2", "_occ"))


def sample_rows(df: DataFrame, cols: list[str], k: int, total: int, seed: int,
                broadcast_limit: int = BROADCAST_ROW_LIMIT,
                rows_per_pick: int = KEY_PATH_ROWS_PER_PICK) -> DataFrame:
    """The ``k`` row occurrences of ``df`` over ``cols`` with the smallest seeded uniforms.

    The same draw as ``bottom_k(occurrences(df, cols, seed), k, total)``.  When
    the table holds at least ``rows_per_pick`` rows per picked row, the
    table-wide shuffle moves only each row's 128-bit content key (with
    map-side combining), never the row text: copies are counted per key, the
    uniforms of the indexed occurrences are drawn from the counts, and only the
    few selected keys are joined back to the rows to recover their content.
    That costs one more scan, so a sample that is a large share of its table
    groups the rows directly instead.  ``total`` is the number of rows of ``df``.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    rows = df.select(*cols)
    if k >= total:
        return rows
    if k == 0:
        return rows.limit(0)
    if total < k * rows_per_pick:
        return bottom_k(occurrences(rows, cols, seed), k, total).select(*cols)
    keyed = rows.select(*content_key(cols))
    counts = keyed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_m"))
    occ = expand_copies(counts).withColumn("_u", seeded_uniform(seed, "_h1", "_h2", "_occ"))
    chosen = bottom_k(occ, k, total)
    per_key = materialise(chosen.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_s")))
    # per_key holds at most k rows; it is broadcast only under the row bound.
    right = F.broadcast(per_key) if k <= broadcast_limit else per_key
    # Copies of a selected key are identical rows: collapse them to one row per
    # content (map-side combined, so a hot key costs one row per task), then
    # repeat that row once per selected occurrence.
    content = (
        rows.select(*cols, *content_key(cols))
        .join(right.select("_h1", "_h2"), ["_h1", "_h2"], "left_semi")
        .distinct()
    )
    repeated = content.join(right, ["_h1", "_h2"]).withColumn(
        "_i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_s")))
    )
    return repeated.select(*cols)


def bottom_k(occ: DataFrame, k: int, total: int) -> DataFrame:
    """The ``k`` occurrences with the smallest uniforms (all of them when ``k >= total``).

    ``total`` is the number of occurrences in ``occ``.  Ties in ``_u`` are
    broken by the content key and occurrence index, so the result is exact.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    if k >= total:
        return occ
    if k == 0:
        return occ.limit(0)
    ensure_checkpoint_dir(occ.sparkSession)
    # Expected candidates: k plus about six standard deviations.
    cut = min(1.0, (k + 6.0 * math.sqrt(k) + 64.0) / float(total))
    while True:
        candidates = occ.filter(F.col("_u") <= F.lit(cut)).checkpoint(eager=True)
        if cut >= 1.0 or candidates.count() >= k:
            break
        cut = min(1.0, cut * 2.0)
    return candidates.orderBy("_u", "_h1", "_h2", "_occ").limit(k)


def first_k_per_group(occ: DataFrame, group_col: str, quotas: DataFrame) -> DataFrame:
    """Mark the ``quota`` smallest-uniform occurrences of every group.

    ``quotas`` has one row per group: (group_col, quota).  Returns ``occ`` with
    boolean ``_selected``.  The exact cut-off is found by histogram refinement:
    each round counts occurrences per (group, bucket of the uniform) - a
    bounded table - and keeps only the bucket where the cumulative count
    crosses the quota.  After two rounds the remaining bucket holds about
    n / 2**32 rows, which are ranked exactly.
    """
    order = ["_u", "_h1", "_h2", "_occ"]
    levels = 2
    bits = HISTOGRAM_BITS
    # state: group, remaining quota within the current interval, interval bucket prefix
    state = quotas.select(
        F.col(group_col),
        F.col("quota").cast("bigint").alias("_need"),
        F.lit(0).cast("bigint").alias("_prefix"),
    )
    bucket_exprs = []
    for level in range(levels):
        bucket_exprs.append(
            F.pmod(F.floor(F.col("_u") * F.lit(float(2 ** (bits * (level + 1))))), F.lit(2**bits)).cast("bigint")
        )
    prefix_expr = F.lit(0).cast("bigint")
    for level in range(levels):
        bucket = bucket_exprs[level]
        hist = (
            occ.withColumn("_prefix", prefix_expr)
            .join(F.broadcast(state), [group_col, "_prefix"])
            .groupBy(group_col, "_prefix", "_need", bucket.alias("_b"))
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        w = Window.partitionBy(group_col).orderBy("_b")
        hist = hist.withColumn("_cum", F.sum("_n").over(w))
        crossing = hist.filter((F.col("_cum") >= F.col("_need")) & (F.col("_cum") - F.col("_n") < F.col("_need")))
        state = crossing.select(
            F.col(group_col),
            (F.col("_need") - (F.col("_cum") - F.col("_n"))).alias("_need"),
            (F.col("_prefix") * F.lit(2**bits) + F.col("_b")).alias("_prefix"),
        )
        state = materialise(state)
        prefix_expr = prefix_expr * F.lit(2**bits) + bucket
    # Final round: rank the rows of the last bucket exactly.
    last = (
        occ.withColumn("_prefix", prefix_expr)
        .join(F.broadcast(state), [group_col, "_prefix"])
        .withColumn("_r", F.row_number().over(Window.partitionBy(group_col).orderBy(*order)))
        .filter(F.col("_r") == F.col("_need"))
        .select(F.col(group_col), *[F.col(c).alias("_cut" + c) for c in order])
    )
    last = materialise(last)
    full_prefix = prefix_expr
    bounds = state.select(F.col(group_col), F.col("_prefix").alias("_last_prefix")).join(last, group_col, "left")
    marked = occ.join(F.broadcast(bounds), group_col, "left").withColumn("_fp", full_prefix)
    before_bucket = F.col("_fp") < F.col("_last_prefix")
    in_bucket = F.col("_fp") == F.col("_last_prefix")
    tuple_le = _tuple_le([F.col(c) for c in order], [F.col("_cut" + c) for c in order])
    selected = F.coalesce(before_bucket | (in_bucket & tuple_le), F.lit(False))
    return marked.withColumn("_selected", selected).drop(
        "_fp", "_last_prefix", *["_cut" + c for c in order]
    )


def _tuple_le(left, right):
    """Lexicographic left <= right."""
    if len(left) == 1:
        return left[0] <= right[0]
    return (left[0] < right[0]) | ((left[0] == right[0]) & _tuple_le(left[1:], right[1:]))


def materialise(df: DataFrame) -> DataFrame:
    """Compute an intermediate once and cut its lineage (checkpoint in the shared folder)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def largest_remainder_quotas(counts: DataFrame, class_col: str, fraction: float, priority: list[str]) -> DataFrame:
    """Per-class test quotas for a stratified holdout.

    ``counts`` has (class_col, rows).  test_total = ceil(n x fraction); class c
    gets floor(test_total x n_c / n), and the classes with the largest
    fractional parts get one more until the quotas sum to test_total; equal
    fractional parts go to the class listed first in ``priority``.  All
    arithmetic is on integers, so quotas are exact.
    """
    num, den = _fraction(fraction)
    w_all = Window.partitionBy()
    pri = F.lit(len(priority))
    for i, name in reversed(list(enumerate(priority))):
        pri = F.when(F.col(class_col) == F.lit(name), F.lit(i)).otherwise(pri)
    q = (
        counts.withColumn("_n", F.sum("rows").over(w_all))
        .withColumn("_total", F.expr(f"(_n * {num} + {den - 1}) div {den}"))
        .withColumn("_product", F.col("_total").cast("decimal(19,0)") * F.col("rows").cast("decimal(19,0)"))
        .withColumn("_floor", F.expr("_product div _n"))
        .withColumn("_rem", F.pmod("_product", F.col("_n").cast("decimal(19,0)")))
        .withColumn("_pri", pri)
        .withColumn("_short", F.col("_total") - F.sum("_floor").over(w_all))
        .withColumn("_rank", F.row_number().over(Window.partitionBy().orderBy(F.desc("_rem"), "_pri")))
    )
    return q.select(
        F.col(class_col),
        F.col("rows"),
        F.col("_total").alias("test_total"),
        F.col("_n").alias("n"),
        (F.col("_floor") + F.when(F.col("_rank") <= F.col("_short"), 1).otherwise(0)).cast("bigint").alias("quota"),
    )


def _fraction(fraction: float) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(str(fraction)).limit_denominator(10**6)
    return f.numerator, f.denominator


def negative_cap(matched: int, normals: int, ratio: int, maximum: int) -> tuple[int, str]:
    """How many normal rows a prepared sample may hold, and which limit binds."""
    if ratio < 1 or maximum < 1:
        raise ValueError("negative_ratio and max_negatives must be at least 1")
    ratio_cap = ratio * matched
    selected = min(normals, ratio_cap, maximum)
    binding = "normals" if selected == normals else ("ratio" if selected == ratio_cap else "max")
    return selected, binding


def stratified_assign(df: DataFrame, cols: list[str], class_col: str, priority: list[str],
                      fraction: float, seed: int) -> DataFrame:
    """Tag every row of ``df`` 'train' or 'test' for a seeded stratified holdout.

    Per class, test gets exactly its largest-remainder quota of ceil(n x
    fraction) rows: the quota smallest occurrence uniforms, so the split is
    identical under any partitioning or row order and repeated rows are
    separate rows.  Returns ``cols`` plus ``split``.
    """
    occ = materialise(occurrences(df.select(*cols), cols, seed))
    counts = df.groupBy(F.col(class_col)).agg(F.count(F.lit(1)).alias("rows"))
    quotas = largest_remainder_quotas(counts, class_col, fraction, priority)
    marked = first_k_per_group(occ, class_col, quotas.select(class_col, "quota"))
    return marked.select(*cols, F.when(F.col("_selected"), F.lit("test")).otherwise(F.lit("train")).alias("split"))
