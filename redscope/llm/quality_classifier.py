"""Text quality by compression: how well known good and known bad texts explain a document.

Two zstandard dictionaries are built from labelled text, one per label.  Every
document is compressed in short blocks with each of them.  The normalised
difference of the compressed sizes, and the sizes themselves, become a
probability through a logistic curve fitted on other labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redscope.llm.text import filled, slices

# Fitting uses at most this many labelled documents, whole: per label for a dictionary, in all for the curve.
DICTIONARY_DOCS, CURVE_DOCS = 2000, 20_000
DICTIONARY_BYTES = 112 << 10
# Bytes compressed at a time, when a dictionary is trained as when a text is scored.  The blocks cover the whole text.
BLOCK_BYTES = 400
LEVEL = 3
FEATURES = ("difference", "worst_difference", "smallest_block", "size", "length")


class Model(NamedTuple):
    """A fitted classifier: the dictionaries for labels 0 and 1 and the curve over standardised features."""

    dictionaries: tuple[bytes, bytes] | None
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def _blocks(text: bytes) -> list[bytes]:
    return [text[k : k + BLOCK_BYTES] for k in range(0, len(text), BLOCK_BYTES)] or [b""]


def features(texts: list[bytes], dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    coders = []
    for content in dictionaries:
        data = zstandard.ZstdCompressionDict(content)
        data.precompute_compress(level=LEVEL)
        coders.append(zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False, write_dict_id=False).compress)
    rows = np.zeros((len(texts), len(FEATURES)))
    for i, text in enumerate(texts):
        blocks = _blocks(text)
        bad, good = (np.array([len(f(b)) for b in blocks]) for f in coders)
        plain = np.array([len(b) + 12 for b in blocks])  # a frame of an empty block has about 12 bytes
        best = np.minimum(bad, good)
        rows[i] = (bad - good).sum() / (bad + good).sum(), ((bad - good) / (bad + good)).min(), np.log((best / plain).min()), np.log(best.sum() / plain.sum()), np.log(len(text) + 20)
    return rows


def _terms(rows: np.ndarray, center: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """A constant, the standardised features and their products."""
    z = np.clip((rows - center) / scale, -8, 8)
    pairs = [z[:, i] * z[:, j] for i in range(z.shape[1]) for j in range(i, z.shape[1])]
    return np.column_stack([np.ones(len(z)), z, *pairs])


def _probability(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))


def _curve(terms: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge-regularised logistic regression by Newton steps."""
    weights = np.zeros(terms.shape[1])
    for _ in range(50):
        p = _probability(terms, weights)
        slope = terms.T @ (p - labels) + weights
        curvature = (terms * (p * (1 - p))[:, None]).T @ terms + np.eye(len(weights))
        step = np.linalg.solve(curvature, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves when they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", seed: int = 42) -> Model:
    """Fit on ``labels`` (id and a 0/1 label); rows with another label are left out, and of repeated ids the lowest label counts.

    Half of the labelled ids may serve the dictionaries, the other half the
    curve.  Without documents of both labels the score of every text is the
    share of label 1, or 0.5 when there is none.  Fewer than some dozens of
    documents of a label are too few to recognise others like them.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).cast("int").alias("label"))
    drawn = known.withColumn("draw", F.xxhash64(F.lit(seed), "_id"))
    even = F.pmod("draw", F.lit(2)) == 0
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def chosen(part: DataFrame, count: int) -> DataFrame:
        return F.broadcast(part.orderBy("draw", "_id").limit(count))  # at most CURVE_DOCS short rows

    samples = []
    for label in (0, 1):
        found = texts.join(chosen(drawn.where(even & (F.col("label") == label)), DICTIONARY_DOCS), "_id").select("draw", "text").limit(DICTIONARY_DOCS).collect()
        whole = [r["text"].encode() for r in sorted(found)]
        samples.append([block for text in whole if text for block in _blocks(text)])
    nothing = np.zeros(len(FEATURES))
    if not all(samples):
        share = known.agg(F.avg("label")).first()[0]
        odds = np.clip(0.5 if share is None else share, 1e-6, 1 - 1e-6)
        return Model(None, nothing, nothing + 1, np.array([np.log(odds / (1 - odds))]))
    dictionaries = (_dictionary(samples[0]), _dictionary(samples[1]))
    # When the other half lacks a label, as in tiny samples, the curve uses all labelled documents.
    rest = drawn.where(~even)
    if rest.select("label").distinct().count() < 2:
        rest = drawn
    rows = _measured(texts.join(chosen(rest, CURVE_DOCS), "_id").select(F.col("label").alias("key"), "text"), dictionaries).limit(CURVE_DOCS).collect()
    table = np.array(sorted((r["key"], *r["features"]) for r in rows), float).reshape(-1, 1 + len(FEATURES))
    center, scale = table[:, 1:].mean(axis=0), table[:, 1:].std(axis=0) + 1e-6
    return Model(dictionaries, center, scale, _curve(_terms(table[:, 1:], center, scale), table[:, 0]))


def _measured(rows: DataFrame, dictionaries: tuple[bytes, bytes]) -> DataFrame:
    """``key`` and ``features`` of rows with ``key`` and ``text``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            table = features(filled(batch.column("text")).cast(pa.large_binary()).to_pylist(), dictionaries)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(list(table), pa.list_(pa.float64()))], names=["key", "features"])

    return rows.mapInArrow(measure, f"key {rows.schema['key'].dataType.simpleString()}, features array<double>")


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as ``doc``, a struct of all input columns, with ``score``: the probability of label 1.

    Null and empty texts are scored as empty.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            if model.dictionaries is None:
                terms = np.ones((batch.num_rows, 1))
            else:
                table = features(filled(batch.column("text")).cast(pa.large_binary()).to_pylist(), model.dictionaries)
                terms = _terms(table, model.center, model.scale)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(_probability(terms, model.weights))], names=["doc", "score"])

    return rows.mapInArrow(scored, rows.drop("text").withColumn("score", F.lit(0.0)).schema)
