"""Pack documents into fixed windows with lexical neighbours side by side.

The corpus is dealt into shards of documents with similar vocabulary.  Each
shard builds a BM25 inverted index over its documents' token ids, with
document frequencies of the whole corpus.  A window starts with the next
unused document, the seed, and is filled with the unused documents that the
index ranks highest for the seed.  A document that does not fit is cut; its
rest opens the next window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redscope.llm.tables import kept
from redscope.llm.text import filled, mixed, ranges, slices
from redscope.llm.tokens import encoder, vocabulary_path

WINDOW = 2048
# Ids of one index shard; a longer document is a shard alone.
SHARD_IDS = 4 << 20
# Text bytes tokenized at a time.
TOKENIZED_BYTES = 4 << 20
# BM25's usual constants.
K1, B = 1.2, 0.75
# Ids that more than this share of a shard's documents hold are scored by a matrix, the others by posting lists.
COMMON = 1 / 8
# Neighbours of a seed that are put in order at first; few windows need more.
FIRST_NEIGHBOURS = 64

_TOKENS = "doc_id long, row_no long, affinity long, n_ids long, ids binary, frequency array<int>"
_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def tokenize(docs: DataFrame, end_id: int, vocabulary: str | None, id_col: str, text_col: str) -> DataFrame:
    """Each document's ids with ``end_id`` at the end, and an affinity that documents of similar vocabulary tend to share.

    The ids are uint16 if the vocabulary allows it, else uint32 (little-endian).
    Every task adds one row without ids: how many of its documents hold each id.
    """
    tokenizer = vocabulary_path(vocabulary)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "row_no", "affinity", "n_ids", "ids", "frequency"]
        frequency = np.zeros(max(encoder(tokenizer).size, end_id + 1), np.int32)
        kind = np.dtype("<u2" if len(frequency) <= 1 << 16 else "<u4")
        order = mixed(np.arange(len(frequency), dtype=np.uint64)) >> np.uint64(1)
        for batch in slices(batches, "text", TOKENIZED_BYTES):
            ids, bounds = encoder(tokenizer).encode(filled(batch.column("text")))
            ids, bounds = np.insert(ids, bounds[1:], end_id).astype(kind), bounds + np.arange(len(bounds))
            affinity = np.minimum.reduceat(order[ids], bounds[:-1]).astype(np.int64)
            held = np.repeat(np.arange(batch.num_rows, dtype=np.int64) * len(frequency), np.diff(bounds)) + ids
            held.sort()
            held = held[np.concatenate([[True], held[1:] != held[:-1]])]  # each document's ids once
            frequency += np.bincount(held % len(frequency), minlength=len(frequency)).astype(np.int32)
            binary = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(bounds * kind.itemsize), pa.py_buffer(ids)])
            counts = pa.nulls(batch.num_rows, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_no"), pa.array(affinity), pa.array(np.diff(bounds)), binary.cast(pa.binary()), counts], names=names)
        if frequency.any():
            none = [pa.nulls(1, pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([*none, pa.nulls(1, pa.binary()), pa.array([frequency], pa.list_(pa.int32()))], names=names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row_no"), F.col(text_col).alias("text"))
    return rows.mapInArrow(tokens, _TOKENS)


class Index:
    """A BM25 inverted index over the documents of one shard."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, rarity: np.ndarray, mean_length: float):
        n = len(bounds) - 1
        lengths = np.diff(bounds)
        # Sorted in place: copies of all ids would double the memory of a large shard.
        terms = np.repeat(np.arange(n, dtype=np.int64) * len(rarity), lengths)
        terms += ids
        terms.sort()
        first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
        terms, counts = terms[first], np.diff(first, append=len(terms))
        doc, self.term = np.divmod(terms, len(rarity))
        weight = (rarity[self.term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[doc] / mean_length))).astype(np.float32)
        self.first = np.searchsorted(doc, np.arange(n + 1))  # a document's terms
        common = np.flatnonzero(np.bincount(self.term, minlength=len(rarity)) > COMMON * n)
        self.column = np.full(len(rarity), -1)
        self.column[common] = np.arange(len(common))
        column = self.column[self.term]
        self.matrix = np.zeros((n, len(common)), np.float32)
        self.matrix[doc[column >= 0], column[column >= 0]] = weight[column >= 0]
        listed = np.flatnonzero(column < 0)
        listed = listed[np.argsort(self.term[listed], kind="stable")]
        self.posted, self.posted_weight = doc[listed], weight[listed]
        self.list_start = np.concatenate([[0], np.cumsum(np.bincount(self.term[listed], minlength=len(rarity)))])
        self.n = n

    def ranked(self, seed: int, used: np.ndarray, most: int | None = None) -> np.ndarray:
        """Unused documents that share an id with the seed, best first; every id of the seed counts.

        Given ``most``, only that many of the best, and those as good as the last of them.
        """
        terms = self.term[self.first[seed] : self.first[seed + 1]]
        column = self.column[terms]
        asked = np.zeros(self.matrix.shape[1], np.float32)
        asked[column[column >= 0]] = 1
        terms = terms[column < 0]
        postings = ranges(self.list_start[terms], self.list_start[terms + 1] - self.list_start[terms])
        score = np.bincount(self.posted[postings], self.posted_weight[postings], self.n) + self.matrix @ asked
        score[used] = 0
        found = np.flatnonzero(score)
        if most and most < len(found):
            found = np.flatnonzero(score >= np.partition(score, -most)[-most])
        return found[np.argsort(-score[found], kind="stable")]


def fill(index: Index, lengths: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill all sequences but the last."""
    used = np.zeros(len(lengths), bool)
    pieces, sequence, offset = [], 0, 0
    unseen, neighbours = 0, iter(())

    def ranked(seed: int) -> Iterator[int]:
        for most in (FIRST_NEIGHBOURS, None):
            yield from index.ranked(seed, used, most).tolist()

    while True:
        doc = next((d for d in neighbours if not used[d]), None)
        if doc is None:
            while unseen < len(used) and used[unseen]:
                unseen += 1
            if unseen == len(used):
                return pieces
            doc = unseen
            neighbours = None
        used[doc] = True
        start = 0
        while start < lengths[doc]:
            if offset == window:
                sequence, offset, neighbours = sequence + 1, 0, None  # the document opens a window: it is the seed
            length = min(int(lengths[doc]) - start, window - offset)
            pieces.append((doc, start, length, sequence, offset))
            start, offset = start + length, offset + length
        if offset == window:
            sequence, offset, neighbours = sequence + 1, 0, iter(())
        elif neighbours is None:
            neighbours = ranked(doc)


def pack(docs: DataFrame, end_id: int, window: int = WINDOW, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` and ``length`` in the document's ids, ``ids`` (uint32, little-endian),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Every id of every document, with the end id after each, is in exactly one
    piece.  Only the last sequence of a shard can be shorter than ``window``.
    A null or empty text is just the end id.  Rows that repeat an id are
    separate documents.  An empty table gives no rows.
    """
    tokens = kept(tokenize(docs, end_id, vocabulary, id_col, text_col), "pack-tokens")
    texts = tokens.where("frequency IS NULL")
    # One number per vocabulary entry, whatever the corpus.
    frequency = tokens.where("frequency IS NOT NULL").select(F.posexplode("frequency")).where("col > 0").groupBy("pos").agg(F.sum("col").alias("n")).collect()
    total = texts.agg(F.count("*").alias("docs"), F.sum("n_ids").alias("ids")).first()
    rarity = np.zeros(max([r["pos"] for r in frequency], default=0) + 1)
    for row in frequency:
        rarity[row["pos"]] = np.log1p((total["docs"] - row["n"] + 0.5) / (row["n"] + 0.5))
    mean_length = (total["ids"] or 0) / max(total["docs"], 1)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequences = TaskContext.get().partitionId() << 33
        encoder.cache_clear()  # this worker process may have tokenized before, and needs the memory now

        def shard(names: list[pa.Array], parts: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal sequences
            ids, lengths = np.concatenate(parts), np.concatenate(sizes)
            parts.clear()
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            cut = np.array(fill(Index(ids, bounds, rarity, mean_length), lengths, window), np.int64)
            doc, start, length, sequence, offset = cut.T
            moved = ids[ranges(bounds[doc] + start, length)].astype("<u4")
            ends = np.concatenate([[0], np.cumsum(length)]) * 4
            binary = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(moved)]).cast(pa.binary())
            columns = [pa.concat_arrays(names).take(pa.array(doc)), pa.array(start), pa.array(length), binary, pa.array(lengths[doc]), pa.array(sequences + sequence), pa.array(offset)]
            sequences += int(sequence[-1]) + 1
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        names, parts, sizes, held = [], [], [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column("ids").cast(pa.large_binary())
            ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: batch.num_rows + 1]
            width = int(ends[1] - ends[0]) // batch.column("n_ids")[0].as_py()
            ids, ends, start = np.frombuffer(column.buffers()[2], f"<u{width}"), ends // width, 0
            while start < batch.num_rows:
                # As many documents as the shard has room for, and at least one if it is empty.
                stop = int(np.searchsorted(ends, ends[start] + SHARD_IDS - held, side="right")) - 1
                stop = max(stop, start if held else start + 1)
                if stop > start:
                    names.append(batch.column("doc_id").take(pa.array(np.arange(start, stop))))
                    parts.append(ids[ends[start] : ends[stop]].copy())  # the batch can go before the shard is full
                    sizes.append(np.diff(ends[start : stop + 1]))
                    held += int(ends[stop] - ends[start])
                    start = stop
                if start < batch.num_rows:
                    yield shard(names, parts, sizes)
                    names, parts, sizes, held = [], [], [], 0
        if held:
            yield shard(names, parts, sizes)

    near = texts.repartitionByRange("affinity", "row_no").sortWithinPartitions("affinity", "row_no")
    return near.select("doc_id", "n_ids", "ids").mapInArrow(pieces, _PIECES)
