"""Fixed-weight scorecards: a reproducible stand-in for a fitted logistic model.

A weight row (model, feature, level, weight) adds ``weight`` to the log-odds
when the row's feature value equals ``level`` as text (a boolean flag matches
``'true'``), or ``weight x value`` when ``level`` is null.  The intercept row
is named ``(intercept)``.  A missing value adds nothing.

The weight table is configuration, not data: it is read through a bounded
``limit`` so a mistaken multi-million-row table fails fast instead of being
pulled to the driver.  The weights then become one JVM-side column expression,
so scoring stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "(intercept)"
MAX_WEIGHT_ROWS = 10_000
# Log-odds are snapped to this grid: weights are short decimals, and binary
# summation error would otherwise split mathematically equal scores, which
# changes tie handling in ranking metrics.
LOG_ODDS_GRID = 1e9


def snap(z: Column) -> Column:
    return F.rint(z * F.lit(LOG_ODDS_GRID)) / F.lit(LOG_ODDS_GRID)


@dataclass(frozen=True)
class Scorecard:
    intercept: float
    # (feature, [(level, weight), ...], [numeric weight, ...]) in first-appearance order.
    terms: tuple

    def log_odds(self, prefix: str = "") -> Column:
        """intercept + one term per feature, summed left to right in weight-table order."""
        z = F.lit(float(self.intercept))
        for feature, levels, numeric in self.terms:
            col = F.col(prefix + feature)
            if levels:
                text = col.cast("string")
                term = None
                for level, weight in levels:
                    term = (term if term is not None else F).when(text == F.lit(level), F.lit(float(weight)))
                z = z + term.otherwise(F.lit(0.0))
            for weight in numeric:
                z = z + F.coalesce(col.cast("double") * F.lit(float(weight)), F.lit(0.0))
        return z

    def score(self, prefix: str = "") -> Column:
        """Probability 1 / (1 + exp(-z)) of the snapped log-odds."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-snap(self.log_odds(prefix))))


def load_scorecard(weights: DataFrame, model: str) -> Scorecard:
    """Build the scorecard of one model from a (weight_id, model, feature, level, weight) table."""
    rows = (
        weights.filter(F.col("model") == model)
        .select("weight_id", "feature", "level", "weight")
        .limit(MAX_WEIGHT_ROWS + 1)
        .collect()
    )
    if len(rows) > MAX_WEIGHT_ROWS:
        raise ValueError(f"weight table for model {model!r} exceeds {MAX_WEIGHT_ROWS} rows")
    if not rows:
        raise ValueError(f"no weights for model {model!r}")
    rows = sorted(rows, key=lambda r: (r["weight_id"] is None, r["weight_id"]))
    intercept = 0.0
    order: list[str] = []
    levels: dict[str, list] = {}
    numeric: dict[str, list] = {}
    for r in rows:
        if r["feature"] == INTERCEPT:
            intercept += float(r["weight"])
            continue
        if r["feature"] not in levels:
            order.append(r["feature"])
            levels[r["feature"]] = []
            numeric[r["feature"]] = []
        if r["level"] is None:
            numeric[r["feature"]].append(float(r["weight"]))
        else:
            levels[r["feature"]].append((r["level"], float(r["weight"])))
    terms = tuple((f, tuple(levels[f]), tuple(numeric[f])) for f in order)
    return Scorecard(intercept=intercept, terms=terms)


def with_scorecard(df: DataFrame, weights: DataFrame, model: str, name: str = "score") -> DataFrame:
    """Append the scorecard probability of ``model`` as column ``name``."""
    return df.withColumn(name, load_scorecard(weights, model).score())
