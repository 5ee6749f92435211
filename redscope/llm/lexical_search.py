"""Ranked lexical search: the best documents for each item of a query table, exactly.

Every document is a vector of integer term impacts (inverse document frequency
times saturated term count), restricted to terms that some item holds; its
score for an item is their inner product.  The vectors are written in order of
length (Euclidean norm), which turns ranges of lengths into buckets:

1. the longest vectors are searched first; an item's k-th best score among them
   is a floor that no worse document can pass;
2. by the Cauchy-Schwarz inequality a bucket whose longest vector times the
   item's length stays below the floor holds no result.  The bound that serves
   all items becomes a filter on the stored length, so files of short vectors
   are not even read;
3. inside a bucket, each term's largest impact bounds what a document without
   the item's decisive terms can reach, and documents below the floor are left out;
4. the survivors are scored again in 64-bit integers.

Each task keeps at most k documents per item, and its floors rise as it reads.
Bounds only skip documents that cannot be among the best k, so results are
those of scoring every pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redscope.llm.tables import kept
from redscope.llm.text import Words, filled, ranges, slices, split_words

# Item text that is searched for at once; more items take further passes over the documents.
ITEM_BYTES = 4 << 20
# The share of the longest vectors that sets the first floors.
HEAD_SHARE = 0.02
# Term impacts of one bucket inside a task.
BUCKET_IMPACTS = 1 << 20
# Lengths are rounded, so their products may be too low by this share.
ROUNDING = 1e-9

# Letters, digits and all characters beyond ASCII form terms; A-Z are lower-cased.
_BYTES = np.full(256, ord(" "), np.uint8)
_BYTES[128:] = np.arange(128, 256)
for _first, _last, _shift in ("09 ", "az ", "AZa"):
    _BYTES[ord(_first) : ord(_last) + 1] = np.arange(ord(_last) - ord(_first) + 1) + ord(_first if _shift == " " else _shift)


class Items(NamedTuple):
    """Some items: their ids, the terms they hold, and per item the terms' numbers and counts."""

    ids: list
    vocabulary: pa.Array
    terms: list[np.ndarray]
    counts: list[np.ndarray]


def terms_of(texts: pa.Array) -> Words:
    """The lower-cased terms of every text."""
    texts = filled(texts)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(_BYTES[data])))


def _item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[Items]:
    """The items in blocks of bounded text; the driver holds one block and one partition of items."""
    ids, texts, size = [], [], 0
    for item_id, text in items.select(F.col(item_col).cast("long"), F.col(text_col)).toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text or "")
        if size > ITEM_BYTES:
            yield _block(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield _block(ids, texts)


def _block(ids: list, texts: list) -> Items:
    words = terms_of(pa.array(texts, pa.large_string()))
    found = [np.unique(words.codes[a:b], return_counts=True) for a, b in zip(words.bounds, words.bounds[1:])]
    return Items(ids, words.vocabulary, [t for t, _ in found], [c for _, c in found])


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _term_counts(docs: DataFrame, items: Items) -> DataFrame:
    """Per document: how many terms it holds, and which of the items' terms how often."""
    vocabulary = items.vocabulary
    size = max(1, len(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = terms_of(batch.column("text"))
            lengths = np.diff(words.bounds)
            code = pc.fill_null(pc.index_in(words.vocabulary, value_set=vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
            place = np.repeat(np.arange(len(lengths)), lengths) * size + code
            place, times = np.unique(place[code >= 0], return_counts=True)
            bounds = np.searchsorted(place, np.arange(len(lengths) + 1) * size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths), _lists(bounds, (place % size).astype(np.int32)), _lists(bounds, times)],
                names=["doc_id", "n_terms", "terms", "times"])

    return docs.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<long>")


def _vectors(counted: DataFrame, items: Items) -> DataFrame:
    """The documents' impact vectors, written from the longest to the shortest."""
    facts = counted.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.sum("n_terms").alias("terms")).first()
    documents, all_terms = facts["documents"], facts["terms"] or 1
    weight = np.zeros(len(items.vocabulary), np.int64)
    # One row for each term of the items, which are bounded.
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weight[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["count"] + 1)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, terms, times = _flat(batch, "terms", "times")
            damping = 12 * (75 + 25 * batch.column("n_terms").to_numpy() * documents // all_terms)
            impacts = weight[terms] * (1_000_000_000 * times // (1000 * times + np.repeat(damping, np.diff(bounds))))
            squares = np.concatenate([[0.0], np.cumsum(impacts.astype(float) ** 2)])
            length = np.sqrt(np.add.reduceat(np.append(impacts.astype(float) ** 2, 0.0), bounds[:-1]) * (np.diff(bounds) > 0)) if len(squares) > 1 else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(length), _lists(bounds, terms), _lists(bounds, impacts)], names=["doc_id", "length", "terms", "impacts"])

    vectors = counted.where(F.size("terms") > 0).mapInArrow(weigh, "doc_id long, length double, terms array<int>, impacts array<long>")
    order = [F.desc("length"), F.asc("doc_id")]  # many copies have one length
    return kept(vectors.where("length > 0").repartitionByRange(*order).sortWithinPartitions(*order), "impact-vectors")


def _flat(batch: pa.RecordBatch, *names: str) -> tuple[np.ndarray, ...]:
    """The bounds and the values of list columns whose lists have equal lengths."""
    lists = [batch.column(name) for name in names]
    bounds = lists[0].offsets.to_numpy().astype(np.int64)
    return bounds - bounds[0], *[c.flatten().to_numpy(zero_copy_only=False) for c in lists]


class Bucket:
    """Impact vectors of similar length, with an inverted list and the largest impact of each term."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.ids, self.bounds, self.terms, self.impacts = ids, bounds, terms, impacts
        order = np.argsort(terms, kind="stable")
        self.rows, self.listed = np.repeat(np.arange(len(ids)), np.diff(bounds))[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.largest = np.zeros(n_terms, np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        self.largest[held] = np.maximum.reduceat(self.listed, self.starts[held]) if len(held) else 0

    def reaching(self, terms: np.ndarray, counts: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``floor``, and their exact scores."""
        most = counts * self.largest[terms]
        order = np.argsort(-most, kind="stable")
        terms, counts, most = terms[order], counts[order], most[order]
        # rest[i]: what the terms from the i-th on can add up to.  Documents without a decisive term stay below the floor.
        rest = np.append(np.cumsum(most[::-1])[::-1], 0)
        decisive = int(np.count_nonzero(rest[:-1] >= floor))
        partial = np.zeros(len(self.ids), np.int64)
        for term, count in zip(terms[:decisive], counts[:decisive]):
            listed = slice(self.starts[term], self.starts[term + 1])
            partial[self.rows[listed]] += count * self.listed[listed]
        left = np.flatnonzero((partial > 0) & (partial + rest[decisive] >= floor))
        if not len(left):
            return left, left
        wanted = np.zeros(len(self.largest), np.int64)
        wanted[terms] = counts
        sizes = np.diff(self.bounds)[left]
        places = ranges(self.bounds[left], sizes)
        scores = np.add.reduceat(wanted[self.terms[places]] * self.impacts[places], np.cumsum(sizes) - sizes)
        good = scores >= floor
        return left[good], scores[good]


def _search(vectors: DataFrame, items: Items, floors: np.ndarray, k: int) -> DataFrame:
    """Each task's best k documents per item that reach the item's floor."""
    lengths = np.array([math.sqrt(float((c.astype(float) ** 2).sum())) for c in items.counts])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = np.maximum(floors, 1)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(lengths)
        for batch in batches:
            ends = batch.column("terms").offsets.to_numpy().astype(np.int64)
            start = 0
            while start < batch.num_rows:
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + BUCKET_IMPACTS, side="right")) - 1)
                part = batch.slice(start, stop - start)
                start = stop
                longest = part.column("length").to_numpy().max()
                alive = np.flatnonzero(lengths * longest * (1 + ROUNDING) >= floor)
                if not len(alive):
                    continue
                # A document without an id comes last among equal scores.
                ids = pc.fill_null(part.column("doc_id"), np.iinfo(np.int64).max).to_numpy()
                bucket = Bucket(ids, *_flat(part, "terms", "impacts"), len(items.vocabulary))
                for i in alive:
                    rows, scores = bucket.reaching(items.terms[i], items.counts[i], floor[i])
                    if len(rows):
                        docs, scores = np.append(best[i][0], ids[rows]), np.append(best[i][1], scores)
                        order = np.lexsort((docs, -scores))[:k]
                        best[i] = docs[order], scores[order]
                        if len(order) == k:
                            floor[i] = max(floor[i], scores[order[-1]])
        sizes = [len(docs) for docs, _ in best]
        item = np.repeat(np.arange(len(best), dtype=np.int32), sizes)
        docs = np.concatenate([docs for docs, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array([items.ids[i] for i in item], pa.int64()), pa.array(docs, mask=docs == np.iinfo(np.int64).max), pa.array(np.concatenate([s for _, s in best]))],
            names=["item", "item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, "item int, item_id long, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 20, doc_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents with a score above 0 for each item.

    Equal scores are ranked by id.  A null text has no terms; an item without
    terms, or whose terms no document holds, gives no rows.  An item or
    document listed twice counts twice.  Ids are whole numbers; other columns
    of both tables are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    results = [spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for block in _item_blocks(items, item_col, text_col):
        vectors = _vectors(kept(_term_counts(texts, block), "term-counts"), block)
        head = vectors.agg(F.percentile_approx("length", 1 - HEAD_SHARE)).first()[0]
        if head is None:
            continue
        first = kept(_ranked(_search(vectors.where(F.col("length") >= head), block, np.zeros(len(block.ids), np.int64), k), k), "first-results")
        floors = np.ones(len(block.ids), np.int64)
        for row in first.where(F.col("rank") == k).toLocalIterator():
            floors[row["item"]] = row["score"]
        reach = [f / math.sqrt(float((c.astype(float) ** 2).sum())) for f, c in zip(floors, block.counts) if len(c)]
        tail = vectors.where((F.col("length") < head) & (F.col("length") >= min(reach) * (1 - ROUNDING)))
        found = first.drop("rank").unionByName(_search(tail, block, floors, k))
        results.append(_ranked(found, k).select("item_id", "rank", "doc_id", "score"))
    together = results[0]
    for part in results[1:]:
        together = together.unionByName(part)
    return together
