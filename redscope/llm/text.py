"""Vectorised helpers for text columns inside Arrow batches.

Words are maximal runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once inside a task; one longer text is handled alone.
SLICE_BYTES = 16 << 20

MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of several texts: text i holds codes[bounds[i]:bounds[i+1]], code c is vocabulary[c]."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def filled(column: pa.Array) -> pa.Array:
    """A string column with nulls as empty texts."""
    column = column.cast(pa.large_string())
    return pc.fill_null(column, pa.scalar("", pa.large_string())) if column.null_count else column


def slices(batches: Iterator[pa.RecordBatch], text_col: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        size = pc.binary_length(filled(batch.column(text_col))).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(size, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # the worker process lives on


def split_words(texts: pa.Array) -> Words:
    """The words of every text, as codes into a vocabulary of the distinct words."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(parts.values)
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    bounds = parts.offsets.to_numpy().astype(np.int64)
    blank = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if blank >= 0:  # blanks at the ends of a text leave an empty part
        real = codes != blank
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        codes = codes[real]
    return Words(codes, bounds, encoded.dictionary)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, the same in every task."""
    import xxhash

    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in vocabulary.cast(pa.large_binary()).to_pylist()), np.uint64, len(vocabulary))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes: a polynomial in MIX modulo 2**64, scrambled."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    done, power, block, scale = 0, 1, hashes, np.array([MIX])
    # Double the span per step: block holds runs of `power` words.
    while True:
        if width & power:
            total = total * scale + block[done : done + n]
            done += power
        power <<= 1
        if power > width:
            return mixed(total)
        block = block[: len(block) - power // 2] * scale + block[power // 2 :]
        scale = scale * scale


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenated index ranges [starts[i], starts[i] + counts[i])."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)
