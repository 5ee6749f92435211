"""Class-weighted, L2-penalised logistic regression as an MLlib pipeline.

Model: categorical features one-hot encoded by exact text in sorted order (a
category unseen in training encodes as all zeros), numeric and boolean
features standardised with the training mean and *population* deviation (a
zero deviation gives 0), then logistic regression minimising

    sum_i w_i * logloss_i + 1/2 * ||beta||^2        (C = 1, intercept free)

with balanced class weights w = n / (2 x class count).  The optimum is unique,
but nearly flat in some directions when there are many rows, where a
first-order method stops too early; Newton's method reaches it in a few steps.

Training runs on *feature cells*: rows are grouped by (features, label) and a
cell's weight is its row count times its class weight.  The objective is
identical to the row-level one, and a billion rows collapse to the number of
distinct feature combinations, so the fit never iterates over raw rows.  Each
step sums one gradient and the second derivatives per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import Identifiable
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redscope.operators.sampling import materialise

# The fit ends when no coefficient moves by more than this.
TOLERANCE = 1e-9
# Relative differences between sums over many rows that are only rounding.
ROUNDING = 1e-12


@dataclass(frozen=True)
class ModelSpec:
    categorical: tuple
    numeric: tuple
    label: str
    positive: str
    negative: str

    @property
    def features(self) -> list[str]:
        return list(self.categorical) + list(self.numeric)


def feature_cells(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """(features..., _y, _n): rows grouped by features and positive flag."""
    return df.groupBy(*spec.features, (F.col(spec.label) == spec.positive).cast("double").alias("_y")).agg(
        F.count(F.lit(1)).alias("_n")
    )


def _optimum(cells: DataFrame, groups: int, inputs: int) -> np.ndarray:
    """The coefficients that minimise the penalised loss over rows of ``g``, ``x``, ``y`` and ``w``.

    They belong to the ``groups`` categories that ``g`` counts from 0, to the
    ``inputs`` values of ``x``, and last to the intercept.  A row is in one
    category only, so their block of second derivatives is diagonal and is
    eliminated: a field of very many categories costs one row of numbers each.
    """
    rest = inputs + 1
    sizes = np.cumsum([1, groups + rest, groups, groups * rest])
    penalty = np.ones(groups + rest)
    penalty[-1] = 0.0

    def at(beta: np.ndarray) -> tuple[float, np.ndarray]:
        """The loss at ``beta`` and Newton's step from there."""

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = np.zeros(sizes[-1] + rest * rest)
            loss, slope, own, cross, curve = np.split(part, sizes)
            for batch in batches:
                x = np.column_stack([batch.column("x").flatten().to_numpy().reshape(batch.num_rows, inputs), np.ones(batch.num_rows)])
                g, y, w = (batch.column(c).to_numpy() for c in ("g", "y", "w"))
                z = x @ beta[groups:] + np.append(beta[:groups], 0.0)[g]
                p = np.exp(-np.logaddexp(0.0, -z))
                error, bend = w * (p - y), w * p * (1.0 - p)
                loss += w @ np.logaddexp(0.0, np.where(y == 1.0, -z, z))
                slope[:groups] += np.bincount(g, error, groups + 1)[:groups]
                slope[groups:] += x.T @ error
                own += np.bincount(g, bend, groups + 1)[:groups]
                cross += np.column_stack([np.bincount(g, bend * column, groups + 1)[:groups] for column in x.T]).ravel()
                curve += ((x * bend[:, None]).T @ x).ravel()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.list_(pa.float64()))], names=["part"])

        parts = cells.mapInArrow(summed, "part array<double>")
        total = parts.select(Summarizer.sum(array_to_vector("part"))).first()[0].toArray()
        loss, slope, own, cross, curve = np.split(total, sizes)
        slope = slope + penalty * beta
        own, cross = own + 1.0, cross.reshape(groups, rest)
        curve = curve.reshape(rest, rest) + np.diag(penalty[groups:])
        scaled = cross / own[:, None]
        others = np.linalg.solve(curve - cross.T @ scaled, slope[groups:] - scaled.T @ slope[:groups])
        return loss[0] + penalty @ beta**2 / 2, np.concatenate([slope[:groups] / own - scaled @ others, others])

    beta = np.zeros(groups + rest)
    loss, step = at(beta)
    while True:
        reached, following = at(beta - step)
        if reached > loss * (1 + ROUNDING):
            step = step / 2  # too far: the loss must not rise
            continue
        beta, settled, before = beta - step, loss - reached <= loss * ROUNDING, np.abs(step).max()
        loss, step = reached, following
        # Steps shrink quadratically near the optimum, until only rounding is left.
        if np.abs(step).max() <= TOLERANCE or (settled and np.abs(step).max() > before / 2):
            return beta


def _linear_stage(coefficients: np.ndarray, intercept: float) -> LinearRegressionModel:
    """A pipeline stage that adds the log-odds.

    PySpark has no public way to make a linear model from known coefficients,
    so the class of the JVM is called as PySpark calls it for other models.
    """
    name = "org.apache.spark.ml.regression.LinearRegressionModel"
    model = LinearRegressionModel(JavaWrapper._new_java_obj(name, Identifiable().uid, Vectors.dense(coefficients), float(intercept)))
    return model.setFeaturesCol("_features").setPredictionCol("_log_odds")


def fit_on_cells(cells: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Fit the pipeline on (features..., _y, _n) cells; returns a PipelineModel."""
    totals = cells.groupBy("_y").agg(F.sum("_n").alias("rows")).collect()
    by_class = {float(r["_y"]): int(r["rows"]) for r in totals}
    n = sum(by_class.values())
    if len(by_class) < 2:
        raise ValueError("training data must contain both classes")
    weight = {y: n / (2.0 * c) for y, c in by_class.items()}
    w = F.when(F.col("_y") == 1.0, F.lit(weight[1.0])).otherwise(F.lit(weight[0.0])) * F.col("_n")
    weighted = cells.withColumn("_w", w)

    # Weighted population moments of the numeric features (two passes over the small cell table).
    means_row = weighted.agg(
        *[(F.sum(F.col(c).cast("double") * F.col("_n")) / F.sum("_n")).alias(c) for c in spec.numeric]
    ).collect()[0]
    means = {c: float(means_row[c]) for c in spec.numeric}
    var_row = weighted.agg(
        *[(F.sum(F.pow(F.col(c).cast("double") - F.lit(means[c]), 2) * F.col("_n")) / F.sum("_n")).alias(c)
          for c in spec.numeric]
    ).collect()[0]
    scales = {}
    for c in spec.numeric:
        std = float(var_row[c]) ** 0.5
        scales[c] = std if std > 0 else 1.0

    idx_cols = [f"_idx_{c}" for c in spec.categorical]
    ohe_cols = [f"_ohe_{c}" for c in spec.categorical]
    z_cols = [f"_z_{c}" for c in spec.numeric]
    indexer = StringIndexer(
        inputCols=list(spec.categorical), outputCols=idx_cols, handleInvalid="keep", stringOrderType="alphabetAsc"
    ).fit(weighted)
    encoder = OneHotEncoder(inputCols=idx_cols, outputCols=ohe_cols, dropLast=True, handleInvalid="error").fit(
        indexer.transform(weighted)
    )
    scale_sql = ", ".join(
        f"(CAST({c} AS DOUBLE) - {means[c]!r}) / {scales[c]!r} AS {z}" for c, z in zip(spec.numeric, z_cols)
    )
    scaler = SQLTransformer(statement=f"SELECT *, {scale_sql} FROM __THIS__")
    assembler = VectorAssembler(inputCols=ohe_cols + z_cols, outputCol="_features")
    # The field with the most categories goes by its index, all other inputs by their values.
    labels = dict(zip(spec.categorical, map(len, indexer.labelsArray), strict=True))
    largest = max(labels, key=labels.get)
    others = [c for c in spec.categorical if c != largest]
    valued = VectorAssembler(inputCols=[f"_ohe_{c}" for c in others] + z_cols, outputCol="_x")
    prepared = valued.transform(scaler.transform(encoder.transform(indexer.transform(weighted))))
    rows = materialise(prepared.select(
        F.col(f"_idx_{largest}").cast("long").alias("g"), vector_to_array("_x").alias("x"), F.col("_y").alias("y"), F.col("_w").alias("w")
    ))
    beta = _optimum(rows, labels[largest], sum(labels[c] for c in others) + len(z_cols))
    before = sum(labels[c] for c in others[: spec.categorical.index(largest)])
    grouped, rest = np.split(beta, [labels[largest]])
    ordered = np.concatenate([rest[:before], grouped, rest[before:-1]])
    return PipelineModel(stages=[indexer, encoder, scaler, assembler, _linear_stage(ordered, rest[-1])])


def fit(df: DataFrame, spec: ModelSpec) -> PipelineModel:
    return fit_on_cells(feature_cells(df, spec), spec)


def positive_probability(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    """``df`` with its columns unchanged plus the probability of the positive class as ``name``."""
    out = model.transform(df)
    return out.select(*[F.col(c) for c in df.columns], (1 / (1 + F.exp(-F.col("_log_odds")))).alias(name))


def expanded_feature_names(model: PipelineModel, spec: ModelSpec) -> list[str]:
    """'categorical__<column>_<value>' per training category, then 'numeric__<column>'."""
    indexer = model.stages[0]
    names = []
    for col, labels in zip(spec.categorical, indexer.labelsArray):
        names += [f"categorical__{col}_{v}" for v in labels]
    names += [f"numeric__{c}" for c in spec.numeric]
    return names


def coefficients(model: PipelineModel, spec: ModelSpec, spark: SparkSession) -> DataFrame:
    """(feature, coefficient) per model input, plus the intercept."""
    linear = model.stages[-1]
    names = expanded_feature_names(model, spec)
    values = [float(v) for v in linear.coefficients.toArray()]
    rows = list(zip(names, values)) + [("intercept", float(linear.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def terms(model: PipelineModel, spec: ModelSpec) -> dict[str, Column]:
    """What each feature adds to the log-odds, as columns over ``model.transform``'s rows; an unseen category adds 0."""
    values = iter(float(v) for v in model.stages[-1].coefficients.toArray())
    found = {}
    for column, labels in zip(spec.categorical, model.stages[0].labelsArray):
        table = [F.lit(x) for label in labels for x in (label, next(values))]
        found[column] = F.coalesce(F.create_map(*table)[F.col(column)], F.lit(0.0))
    return found | {column: F.col(f"_z_{column}") * next(values) for column in spec.numeric}


def save(model: PipelineModel, spec: ModelSpec, path: str, spark: SparkSession) -> None:
    """Save the pipeline and its class names (the pipeline format is data, not executable code)."""
    model.write().save(f"{path}/pipeline")
    spark.createDataFrame(
        [(spec.label, spec.negative, spec.positive)], "label string, negative string, positive string"
    ).coalesce(1).write.json(f"{path}/classes")


def load(path: str, spark: SparkSession, expected: tuple[str, str]) -> PipelineModel:
    """Load a saved model; fails unless its two class names are ``expected`` (negative, positive)."""
    classes = spark.read.schema("label string, negative string, positive string").json(f"{path}/classes").collect()
    if len(classes) != 1 or (classes[0]["negative"], classes[0]["positive"]) != tuple(expected):
        found = None if not classes else (classes[0]["negative"], classes[0]["positive"])
        raise ValueError(f"model classes {found} differ from the expected {tuple(expected)}")
    return PipelineModel.load(f"{path}/pipeline")
