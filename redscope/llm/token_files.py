"""Token files: documents' ids in patched frame-of-reference blocks.

A token file is a Parquet folder.  Its part files are in ascending document
order, and each row is a segment of whole documents with these columns:

* ``part``, ``segment``: the segment's place; ``n_ids``: its number of ids;
* ``doc_ids``, ``doc_sizes``: the documents in it, in order, and their id counts;
* ``minimums``: per block of 1,024 ids the smallest, as uint32;
* ``widths``: per block the bits kept of each id after subtracting the minimum, as uint8;
* ``starts``: per block the byte at which it starts in ``packed``, as uint32, so one block can be read alone;
* ``packed``: the low bits of all ids, block after block, least significant bit first;
* ``exception_places``, ``exception_highs``: the ids too large for their block's width:
  their places in the segment and the bits above the width, as uint32.

All numbers are little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redscope.llm.text import filled, slices
from redscope.llm.tokens import encoder, vocabulary_path

BLOCK = 1024
# The share of a block's ids that must fit its width; the rest become exceptions.
FITTING = 0.9
# A segment ends with the document that takes it to this many ids.
SEGMENT_IDS = 1 << 20
# Text bytes tokenized at a time.
TOKENIZED_BYTES = 4 << 20

_BINARY = ("minimums", "widths", "starts", "packed", "exception_places", "exception_highs")
_SEGMENT = "part int, segment int, n_ids long, doc_ids array<long>, doc_sizes array<long>, " + ", ".join(f"{c} binary" for c in _BINARY)


def pack(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Encode ids (uint32) as blocks."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, "<u4")
    padded[: len(ids)] = ids
    matrix = padded.reshape(blocks, BLOCK)
    minimums = matrix.min(axis=1) if blocks else np.zeros(0, "<u4")
    matrix = matrix - minimums[:, None]
    typical = np.partition(matrix, int(BLOCK * FITTING), axis=1)[:, int(BLOCK * FITTING)] if blocks else minimums
    widths = np.frexp(typical.astype(np.float64))[1].astype(np.uint8)  # the bit length
    starts = np.cumsum(widths.astype(np.int64) * (BLOCK // 8)) - widths.astype(np.int64) * (BLOCK // 8)
    packed = np.zeros(int(widths.sum(dtype=np.int64)) * (BLOCK // 8), np.uint8)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        bits = np.unpackbits(matrix[chosen].reshape(-1, 1).view(np.uint8), axis=1, bitorder="little")[:, :width]
        size = int(width) * (BLOCK // 8)
        packed[(starts[chosen, None] + np.arange(size)).ravel()] = np.packbits(bits.ravel(), bitorder="little")
    highs = (matrix.astype(np.uint64) >> widths[:, None].astype(np.uint64)).astype("<u4").ravel()
    places = np.flatnonzero(highs[: len(ids)])
    return {"minimums": minimums, "widths": widths, "starts": starts.astype("<u4"), "packed": packed, "exception_places": places.astype("<u4"), "exception_highs": highs[places]}


def unpack(n_ids: int, minimums: bytes, widths: bytes, starts: bytes, packed: bytes, exception_places: bytes, exception_highs: bytes) -> np.ndarray:
    """Decode the ids of a segment."""
    base, bits_kept, at = np.frombuffer(minimums, "<u4"), np.frombuffer(widths, np.uint8), np.frombuffer(starts, "<u4").astype(np.int64)
    data = np.frombuffer(packed, np.uint8)
    matrix = np.zeros((len(base), BLOCK), "<u4")
    for width in np.unique(bits_kept[bits_kept > 0]):
        chosen = np.flatnonzero(bits_kept == width)
        size = int(width) * (BLOCK // 8)
        bits = np.unpackbits(data[(at[chosen, None] + np.arange(size)).ravel()], bitorder="little").reshape(-1, width)
        whole = np.zeros((len(bits), 4), np.uint8)
        whole[:, : -(-int(width) // 8)] = np.packbits(bits, axis=1, bitorder="little")
        matrix[chosen] = whole.view("<u4").reshape(-1, BLOCK)
    places = np.frombuffer(exception_places, "<u4").astype(np.int64)
    if len(places):
        matrix.ravel()[places] |= (np.frombuffer(exception_highs, "<u4").astype(np.uint64) << bits_kept[places // BLOCK].astype(np.uint64)).astype("<u4")
    return (matrix + base[:, None]).ravel()[:n_ids]


def write_token_file(docs: DataFrame, path: str, end_id: int, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` to each and write the token file at ``path``.

    Documents are written in ascending id order, null ids first; rows that
    repeat an id stay separate documents.  A null or empty text is just the end
    id.  An empty table gives a file without segments.
    """
    tokenizer = vocabulary_path(vocabulary)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        names: list = []
        sizes: list[int] = []
        parts: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            columns = {"part": [part], "segment": [number], "n_ids": [len(ids)], "doc_ids": [list(names)], "doc_sizes": [list(sizes)]}
            columns |= {k: [v.tobytes()] for k, v in pack(ids).items()}
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * len(_BINARY)]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns.values(), kinds, strict=True)], names=list(columns))

        held = 0
        for batch in slices(batches, "text", TOKENIZED_BYTES):
            ids, bounds = encoder(tokenizer).encode(filled(batch.column("text")))
            counts = np.diff(bounds) + 1
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            ends, start, first = np.cumsum(counts), 0, 0
            doc_ids = batch.column("doc_id").to_pylist()
            while start < len(counts):
                # The documents up to the one that fills the segment.
                stop = min(len(counts), int(np.searchsorted(ends, first + SEGMENT_IDS - held)) + 1)
                names += doc_ids[start:stop]
                sizes += counts[start:stop].tolist()
                parts.append(ids[first : ends[stop - 1]])
                held += len(parts[-1])
                start, first = stop, int(ends[stop - 1])
                if held >= SEGMENT_IDS:
                    yield segment()
                    number, held = number + 1, 0
                    names, sizes, parts = [], [], []
        if sizes:
            yield segment()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row_no"))
    ordered = rows.repartitionByRange("doc_id", "row_no").sortWithinPartitions("doc_id", "row_no")
    ordered.select("doc_id", "text").mapInArrow(segments, _SEGMENT).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids`` (uint32, little-endian)."""
    file = spark.read.schema(_SEGMENT).parquet(path)
    # One short row per segment; a segment holds about a million ids.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = file.groupBy("part").agg(F.sum("n_ids").alias("n"))
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = file.select("part", "segment", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("inner_start")).join(offsets, "part")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {k: v[0] for k, v in batch.slice(row, 1).to_pydict().items()}
                ids = unpack(one["n_ids"], *[one[c] for c in _BINARY])
                counts = np.array(one["doc_sizes"], np.int64)
                ends = np.concatenate([[0], np.cumsum(counts)])
                texts = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids.astype("<u4").tobytes())])
                columns = [pa.array(one["doc_ids"], pa.int64()), pa.array(ends[:-1]), pa.array(counts), texts.cast(pa.binary())]
                places = [pa.array([one[c]] * len(counts), pa.int32()) for c in ("part", "segment")]
                yield pa.RecordBatch.from_arrays(places + columns, names=["part", "segment", "doc_id", "first", "n_tokens", "ids"])

    found = file.mapInArrow(documents, "part int, segment int, doc_id long, first long, n_tokens long, ids binary")
    start = F.col("part_start") + F.col("inner_start") + F.col("first")
    return found.join(F.broadcast(starts), ["part", "segment"]).select("doc_id", start.alias("start"), "n_tokens", "ids")
