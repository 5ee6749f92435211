"""Whitening of embeddings: uncorrelated components of unit variance, with distributed block matrices.

Entries are first put on a whole-number grid, so that counts, sums and
deviations are exact.  The model is fitted on the distinct vectors, so copies
do not weigh more.  The centred vectors form the row blocks of a
``BlockMatrix``; its transpose times itself is the scatter matrix, whose
eigenvectors are found on the driver (one number per pair of dimensions).
A second multiplication, by the whitening matrix, projects all rows.

Multiplied plainly, all blocks of a tall matrix would meet in the one result
block.  So the left factor puts the blocks of each written part in a block
column of their own; the product then is one scatter matrix per part, and these
are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redscope.llm.tables import kept

# Entries become whole numbers of this fraction.
STEPS = 256
# Numbers in one block.
BLOCK_VALUES = 1 << 17
# Larger whole numbers could overflow the sums of a block.
LARGEST = 2.0**45


class Fit(NamedTuple):
    """The distinct vectors' number, sums per dimension, components (as columns, scaled) and shares of variance."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]
    identity_error: float


def grid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x): the vectors on the grid, without null, incomplete, non-finite and out-of-range ones."""
    value = F.col(vector_col).cast("array<double>")
    # A comparison with NaN holds, as Spark puts it above all numbers.
    bad = F.exists(value, lambda c: c.isNull() | (F.abs(c) * STEPS >= LARGEST))
    usable = df.where(F.coalesce(~bad, F.lit(False)) & (F.size(value) > 0))
    return usable.select(F.col(id_col).alias("id"), F.transform(value, lambda c: F.floor(c * STEPS)).alias("x"))


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of (n * x - sums)^2 of each row, exactly; null beyond 64 bits."""
    largest = n * float(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if x.shape[1] * largest**2 < 2.0**62:
        return ((n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [v if v < 2**63 else None for v in exact]


def _blocks(vectors: DataFrame, dims: int, name: str, fit: tuple[int, list[int]] | None = None) -> DataFrame:
    """The vectors in numbered blocks; with the fit's number and sums also their deviations."""
    id_type = vectors.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, rows = TaskContext.get().partitionId(), 0, max(1, BLOCK_VALUES // dims)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                piece = batch.slice(start, rows)
                x = piece.column("x").flatten().to_numpy().reshape(-1, dims)
                ids = pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), piece.column("id"))
                far = _deviations(x, *fit) if fit else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([place], pa.int32()), ids, pa.array([x.tobytes()]), pa.array([len(x)]), pa.array([x.sum(axis=0).tolist()]), pa.array([far], pa.list_(pa.int64()))],
                    names=["part", "place", "ids", "x", "rows", "sums", "deviations"])
                place += 1

    schema = f"part int, place int, ids array<{id_type}>, x binary, rows long, sums array<long>, deviations array<long>"
    blocks = kept(vectors.mapInArrow(cut, schema), name)
    # Numbers that no block has are rows of zeros to a block matrix.
    places = (blocks.agg(F.max("place")).first()[0] or 0) + 1
    return blocks.withColumn("block", F.col("part") * places + F.col("place"))


def _matrix(blocks: DataFrame, dims: int, mean: np.ndarray, by_part: bool = False) -> BlockMatrix:
    """The centred vectors as a block matrix with one block column, or one for each part."""
    rows = max(1, BLOCK_VALUES // dims)

    def centred(row) -> tuple[tuple[int, int], DenseMatrix]:
        x = np.zeros((rows, dims))
        x[: row["rows"]] = np.frombuffer(row["x"], np.int64).reshape(-1, dims) - mean
        return (row["block"], row["part"] if by_part else 0), DenseMatrix(rows, dims, x.ravel(), isTransposed=True)

    return BlockMatrix(blocks.select("block", "part", "rows", "x").rdd.map(centred), rows, dims)


def _projected(blocks: DataFrame, dims: int, mean: np.ndarray, directions: np.ndarray):
    """The rows of each block times the whitening matrix, as pairs of block number and array."""
    context = blocks.sparkSession.sparkContext
    whitening = DenseMatrix(dims, directions.shape[1], directions.ravel(order="F"))
    factor = BlockMatrix(context.parallelize([((0, 0), whitening)], 1), dims, directions.shape[1])
    return _matrix(blocks, dims, mean).multiply(factor).blocks.map(lambda b: (b[0][0], b[1].toArray()))


def fit_whitening(vectors: DataFrame, dims: int, components: int) -> Fit:
    """Fit on the distinct ones of the grid vectors, which all have ``dims`` entries."""
    blocks = _blocks(vectors.select("x").distinct().select(F.lit(0).alias("id"), "x"), dims, "distinct-vectors")
    n = blocks.agg(F.sum("rows")).first()[0]
    per_dimension = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s")).orderBy("pos")
    sums = [int(r["s"]) for r in per_dimension.collect()]
    mean = np.array([s / n for s in sums])
    product = _matrix(blocks, dims, mean, by_part=True).transpose().multiply(_matrix(blocks, dims, mean))
    covariance = product.blocks.map(lambda b: b[1].toArray()).treeReduce(np.add) / n
    values, vectors_ = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    values, total = values[order], np.trace(covariance)
    # A direction in which the vectors do not differ gives 0 for all rows.
    real = values > max(total, 0.0) * dims * np.finfo(float).eps
    directions = vectors_[:, order] * np.where(real, 1 / np.sqrt(np.where(real, values, 1.0)), 0.0)
    whitened = _projected(blocks, dims, mean, directions).map(lambda b: b[1].T @ b[1]).treeReduce(np.add) / n
    explained = [float(v / total) if total > 0 else 0.0 for v in values]
    return Fit(n, sums, directions, explained, float(np.abs(whitened - np.eye(len(order))).max()))


def whiten(df: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n, deviation, whitened, explained, identity_error) of each usable vector.

    ``whitened`` has one number per component, by falling share of the variance
    (``explained``).  ``deviation`` is the exact squared distance from the mean
    times n^2, null beyond 64 bits.  ``identity_error`` tells how far the
    whitened covariance is from the identity.  Left out are vectors that are
    null or empty or hold null, non-finite or huge entries, and those of
    another length than most.  No usable vector gives no rows.  Other columns are not read.
    """
    spark = df.sparkSession
    vectors = grid_vectors(df, id_col, vector_col)
    id_type = vectors.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    lengths = vectors.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims"))
    usual = lengths.first()
    if usual is None:
        return spark.createDataFrame([], schema)
    dims = usual["dims"]
    vectors = vectors.where(F.size("x") == dims)
    fit = fit_whitening(vectors, dims, min(components, dims))
    blocks = _blocks(vectors, dims, "vectors", (fit.n, fit.sums))
    mean = np.array([s / fit.n for s in fit.sums])
    projected = _projected(blocks, dims, mean, fit.directions).map(lambda b: (b[0], bytearray(np.ascontiguousarray(b[1]).tobytes())))
    joined = blocks.select("block", "ids", "deviations").join(spark.createDataFrame(projected, "block int, z binary"), "block")
    width = len(fit.explained)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, far, z in zip(batch.column("ids"), batch.column("deviations"), batch.column("z")):
                n = len(ids.values)
                z = np.frombuffer(z.as_py(), float)[: n * width]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(z))
                yield pa.RecordBatch.from_arrays([ids.values, far.values, lists], names=["id", "deviation", "whitened"])

    return joined.mapInArrow(rows, f"id {id_type}, deviation long, whitened array<double>").select(
        "id", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, fit.explained)).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
