"""Remove passages that an earlier document holds already.

A window is ``WINDOW`` consecutive words.  Hashes of all windows tell which of
them an earlier document holds, and so which passages recur.  The passages'
texts, cut from the earlier documents, are compiled into Aho-Corasick automata
over words, one for each few documents.  The documents are streamed through
them, and every occurrence is compared word by word, so the hashes only
choose what is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redscope.llm.tables import kept
from redscope.llm.text import filled, mixed, ranges, slices, split_words, window_hashes, word_hashes

WINDOW = 50
# Windows are dealt out by the smallest hash of their word 8-grams, which neighbours mostly share.
GRAM = 8
# The automata look for pieces of this many words; every window of a passage holds a whole one.
PIECE = 10
STRIDE = WINDOW - PIECE + 1
# Text bytes whose windows meet in one bucket, and text bytes hashed or searched at a time.
BUCKET_BYTES, HASHED_BYTES, SEARCHED_BYTES = 8 << 20, 8 << 20, 2 << 20
# A bucket that gets more windows than one for so many of its text bytes is split by the windows' own hashes.
WINDOW_BYTES = 4
# Text bytes whose windows are counted to find such buckets; of a larger table at least one document in 16.
COUNTED_BYTES = 64 << 20
# Bytes of a window hash that are sent; with the bucket they are enough to choose what is compared.
HASH_BYTES = 6

_MATCH = "doc_id long, source long, place long, source_place long, windows long"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[: len(values) - done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _first_equal(hashes: np.ndarray) -> np.ndarray:
    """For every hash the place of the first one that equals it."""
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    first = np.empty(len(hashes), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    return first


def _stretches(*columns: np.ndarray, steps: tuple[int, ...]) -> np.ndarray:
    """Rows of column values and length for every stretch in which each column rises by its step."""
    table = np.stack(columns, axis=1).astype(np.int64)
    if not len(table):
        return np.zeros((0, len(columns) + 1), np.int64)
    starts = np.concatenate([[0], np.flatnonzero((np.diff(table, axis=0) != steps).any(axis=1)) + 1])
    return np.column_stack([table[starts], np.diff(np.append(starts, len(table)))])


def _matches(doc: np.ndarray, place: np.ndarray, first: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Stretches of chosen windows with the earlier document that holds them."""
    source = first[chosen]
    return _stretches(doc[chosen], doc[source], place[chosen], place[source], steps=(0, 0, 1, 1))


def _parts(rows: DataFrame, size: int) -> np.ndarray:
    """Into how many parts each bucket is split, so that words around a common passage do not fill one task.

    The counts of a large table are estimates; equal windows meet whatever the parts.
    """
    parts = np.ones(max(1, ceil(size / BUCKET_BYTES)), np.int64)
    every = min(16, max(1, size // COUNTED_BYTES))
    some = rows.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0)
    sent = _hashed(some, parts).where("hashes IS NOT NULL").groupBy("bucket").agg(F.sum(F.octet_length("hashes")).alias("bytes"))
    for row in sent.collect():  # one number for each bucket
        parts[row["bucket"]] = ceil(row["bytes"] / HASH_BYTES * every / (BUCKET_BYTES / WINDOW_BYTES))
    return parts


def _hashed(rows: DataFrame, parts: np.ndarray) -> DataFrame:
    """Windows by bucket, each split into its ``parts``; those with an earlier document in the same slice of rows are matched at once and travel as ``matches``."""
    names = ["bucket", "hashes", "stretches", "matches"]
    buckets, first_part = len(parts), np.cumsum(parts) - parts

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", HASHED_BYTES):
            ids = batch.column("key").to_numpy()
            by_id = np.argsort(ids, kind="stable")
            words = split_words(filled(batch.column("text")).take(pa.array(by_id)))
            if len(words.codes) < WINDOW:
                continue
            hashes = word_hashes(words.vocabulary)[words.codes]
            windows = window_hashes(hashes, WINDOW)
            bucket = mixed(_sliding_minimum(window_hashes(hashes, GRAM), WINDOW - GRAM + 1)) % np.uint64(buckets)
            row = np.repeat(np.arange(len(ids)), np.diff(words.bounds))
            start = np.flatnonzero(row[: len(windows)] == row[WINDOW - 1 :])
            windows, bucket, doc, place = windows[start], bucket[start].astype(np.int64), ids[by_id][row[start]], start - words.bounds[row[start]]
            # The bits that are not sent choose the part.
            bucket = first_part[bucket] + (windows >> np.uint64(8 * HASH_BYTES)).astype(np.int64) % parts[bucket]
            first = _first_equal(windows)
            later = doc[first] < doc
            found = _matches(doc, place, first, later)
            out = [(int(found[0, 2] + batch.num_rows) % buckets, None, None, found.tobytes())] if len(found) else []
            left = np.flatnonzero(~later)
            left = left[np.argsort(bucket[left], kind="stable")]
            ends = np.flatnonzero(np.diff(bucket[left], append=-1)) + 1
            for low, high in zip([0, *ends[:-1]], ends, strict=True) if len(left) else []:
                own = left[low:high]
                sent = windows[own].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
                out.append((int(bucket[own[0]]), sent, _stretches(doc[own], place[own], steps=(0, 1)).tobytes(), None))
            kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

    return rows.mapInArrow(hashed, "bucket int, hashes binary, stretches binary, matches binary")


def _matched(buckets: DataFrame) -> DataFrame:
    """Match the windows of each bucket; rows must be sorted by bucket."""

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(table: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in np.ascontiguousarray(table.T)], names=[c.split()[0] for c in _MATCH.split(", ")])

        def bucket(hashes: list[bytes], stretches: list[bytes]) -> pa.RecordBatch:
            short = np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, HASH_BYTES)
            values = np.zeros((len(short), 8), np.uint8)
            values[:, :HASH_BYTES] = short
            doc, place, count = np.frombuffer(b"".join(stretches), np.int64).reshape(-1, 3).T
            by_doc = np.argsort(doc, kind="stable")
            values = values.view("<u8").ravel()[ranges((np.cumsum(count) - count)[by_doc], count[by_doc])]
            doc, place = np.repeat(doc[by_doc], count[by_doc]), ranges(place[by_doc], count[by_doc])
            first = _first_equal(values)
            return batch_of(_matches(doc, place, first, doc[first] < doc))

        number, hashes, stretches = None, [], []
        for batch in batches:
            for row in batch.to_pylist():
                if row["matches"] is not None:
                    yield batch_of(np.frombuffer(row["matches"], np.int64).reshape(-1, 5))
                    continue
                if hashes and row["bucket"] != number:
                    yield bucket(hashes, stretches)
                    hashes, stretches = [], []
                number = row["bucket"]
                hashes.append(row["hashes"])
                stretches.append(row["stretches"])
        if hashes:
            yield bucket(hashes, stretches)

    return buckets.mapInArrow(matched, _MATCH)


def _cut(asked: DataFrame) -> DataFrame:
    """The texts of the ranges of words that are asked of each document, words joined by one space."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", HASHED_BYTES):
            words = split_words(filled(batch.column("text")))
            out = []
            for row, (source, wanted) in enumerate(zip(batch.column("source").to_pylist(), batch.column("wanted").to_pylist(), strict=True)):
                own = words.vocabulary.take(pa.array(words.codes[words.bounds[row] : words.bounds[row + 1]])).to_pylist()
                out += [(source, r["low"], r["high"], " ".join(own[r["low"] : r["high"]])) for r in wanted]
            yield pa.RecordBatch.from_pylist([dict(zip(("source", "low", "high", "passage"), row, strict=True)) for row in out], schema=pa.schema([("source", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("passage", pa.string())]))

    return asked.mapInArrow(cut, "source long, low long, high long, passage string")


def automaton(passages: list[np.ndarray]):
    """An automaton over word codes that finds every piece and gives the places where passages hold it: {passage: [place, ...]}."""
    import ahocorasick

    places: dict[tuple, dict[int, list[int]]] = {}
    for number, codes in enumerate(passages):
        for place in range(0, len(codes) - PIECE + 1, STRIDE):
            places.setdefault(tuple(codes[place : place + PIECE].tolist()), {}).setdefault(number, []).append(place)
    found = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for piece, where in places.items():
        found.add_word(piece, where)
    found.make_automaton()
    return found


def covered(codes: np.ndarray, own: range, passages: list[np.ndarray], search) -> np.ndarray:
    """Which words lie in a window that one of the document's ``own`` passages holds."""
    gone = np.zeros(len(codes), bool)
    compared = set()
    for end, where in search.iter(tuple(codes.tolist())):
        start = end - PIECE + 1
        if gone[max(0, start - STRIDE + 1) : start + WINDOW].all():
            continue  # every window around this piece is covered
        for number in own:
            for place in where.get(number, ()):
                shift = start - place
                if (number, shift) in compared:
                    continue
                compared.add((number, shift))
                low, high = max(0, shift), min(len(codes), shift + len(passages[number]))
                differs = np.flatnonzero(codes[low:high] != passages[number][low - shift : high - shift])
                edges = np.concatenate([[-1], differs, [high - low]])
                for k in np.flatnonzero(np.diff(edges) > WINDOW):
                    gone[low + edges[k] + 1 : low + edges[k + 1]] = True
    return gone


def _searched(rows: DataFrame) -> DataFrame:
    """Stream every document through the automaton of its batch and remove what is covered."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SEARCHED_BYTES):
            n = batch.num_rows
            lists = batch.column("passages")
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            words = split_words(pa.concat_arrays([filled(batch.column("text")), pc.list_flatten(lists).cast(pa.large_string())]))
            passages = [words.codes[words.bounds[i] : words.bounds[i + 1]] for i in range(n, len(words.bounds) - 1)]
            search, ends = automaton(passages) if passages else None, np.cumsum(counts)
            stays = np.ones(words.bounds[n], bool)
            for i in np.flatnonzero(counts):
                part = slice(words.bounds[i], words.bounds[i + 1])
                stays[part] = ~covered(words.codes[part], range(ends[i] - counts[i], ends[i]), passages, search)
            bounds = np.concatenate([[0], np.cumsum(stays)])[words.bounds[: n + 1]]
            left = words.vocabulary.take(pa.array(words.codes[: len(stays)][stays]))
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), left), pa.scalar(" ", left.type))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.bounds[: n + 1])), pa.array(np.diff(words.bounds[: n + 1]) - np.diff(bounds)), text.cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    return rows.mapInArrow(searched, "doc_id long, n_words long, n_removed long, text string")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left, joined by one space.

    A word goes when it lies in a window that a row with a smaller id holds
    too; a null id is the smallest.  Rows that share an id remove nothing from
    each other.  Windows are judged on the input, so a chain of copies leaves
    one.  A null text has no words.  An empty table gives no rows.
    """
    key: Column = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), key.alias("key"), F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    texts = rows.select("key", "text")
    buckets = _hashed(texts, _parts(texts, size))
    found = kept(_matched(buckets.repartition("bucket").sortWithinPartitions("bucket")), "passage-matches")

    # A document's matches with the same source and shift are one range of the source's words.
    shift = F.col("place") - F.col("source_place")
    asked = found.groupBy("doc_id", "source", shift.alias("shift")).agg(F.min("source_place").alias("low"), F.max(F.col("source_place") + F.col("windows") + WINDOW - 1).alias("high"))
    asked = asked.select("doc_id", "source", "low", "high").distinct()
    wanted = asked.select("source", "low", "high").distinct().groupBy("source").agg(F.collect_list(F.struct("low", "high")).alias("wanted"))
    passages = _cut(rows.select("key", "text").join(wanted, F.col("key") == F.col("source")).select("source", "text", "wanted"))
    own = asked.join(passages, ["source", "low", "high"]).groupBy("doc_id").agg(F.collect_list("passage").alias("passages"))
    return _searched(rows.join(own.withColumnRenamed("doc_id", "_key"), F.col("key") == F.col("_key"), "left").select("doc_id", "text", "passages"))
