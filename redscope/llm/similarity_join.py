"""Near duplicates: all documents whose word 5-grams have a Jaccard similarity of at least 0.8.

Equal texts are one text with a number of copies.  In each of several tries a
distinct text lies at the node that a prefix of its MinHash signature names.
All prefixes have one length, the longest with which two texts at the threshold
share a node in some trie with the target recall.
Texts that nodes connect are then compared exactly, whole group by whole group.
A large group is cut into blocks, and every two blocks meet in a task, each with
only those of its texts that share a node with the other.  Tasks return a number
of links for each text, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redscope.llm.components import components
from redscope.llm.tables import kept, small
from redscope.llm.text import MIX, filled, mixed, ranges, slices, split_words, window_hashes, word_hashes

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.999
TRIES, LONGEST_PREFIX = 20, 12
# Text bytes and texts of a block; a task compares two at a time.
BLOCK_BYTES, BLOCK_TEXTS = 4 << 20, 500
# Text bytes whose signatures are made together, so that they stay in the processor's cache.
_SIGNED_BYTES = 1 << 20


def prefix_length(threshold: float, recall: float) -> int:
    """The longest prefix that two texts at the threshold share in at least one trie with probability ``recall``."""
    for length in range(LONGEST_PREFIX, 1, -1):
        if 1 - (1 - threshold**length) ** TRIES >= recall:
            return length
    return 1


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's word 5-grams, and n + 1 bounds; a shorter text, even one without words, is one shingle."""
    import xxhash

    words = split_words(texts)
    hashes = word_hashes(words.vocabulary)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    grams = window_hashes(hashes, SHINGLE)
    sizes = np.diff(words.bounds)
    counts = np.maximum(sizes - SHINGLE + 1, 1)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    short = np.flatnonzero(sizes < SHINGLE)
    found = np.zeros(bounds[-1], np.uint64)
    long = np.repeat(sizes >= SHINGLE, counts)
    found[long] = grams[ranges(words.bounds[:-1], counts)[long]]
    found[bounds[short]] = [xxhash.xxh3_64_intdigest(hashes[words.bounds[i] : words.bounds[i + 1]].tobytes()) for i in short]
    return found, bounds


def nodes(texts: pa.Array, length: int) -> np.ndarray:
    """The node of each text in every trie: a hash of the trie's number and ``length`` minimum hashes."""
    hashes, bounds = shingles(texts)
    base = (hashes >> np.uint64(32)).astype(np.uint32)
    seeds = mixed(np.arange(1, TRIES * length + 1, dtype=np.uint64)).astype(np.uint32).reshape(TRIES, length)
    x, y = np.empty_like(base), np.empty_like(base)
    found = np.zeros((len(texts), TRIES), np.uint64)
    for trie in range(TRIES):
        node = np.full(len(texts), trie + 1, np.uint64)
        for seed in seeds[trie]:
            np.bitwise_xor(base, seed, out=x)
            np.multiply(x, np.uint32(0x85EBCA6B), out=x)
            np.right_shift(x, np.uint32(13), out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, np.uint32(0xC2B2AE35), out=x)
            node = node * MIX + np.minimum.reduceat(x, bounds[:-1])
        found[:, trie] = mixed(node)
    return found


def links(texts: pa.Array, copies: np.ndarray, threshold: float, side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For every text the copies of other texts that it is linked to, and the first text of its component.

    With ``side``, only texts of different sides are compared.
    """
    n = len(texts)
    hashes, bounds = shingles(texts)
    doc = np.repeat(np.arange(n), np.diff(bounds))
    order = np.argsort(hashes, kind="stable")
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    distinct = new.copy()
    distinct[1:] |= doc[1:] != doc[:-1]
    term, doc = (np.cumsum(new) - 1)[distinct], doc[distinct]
    size = np.bincount(doc, minlength=n)
    first = np.concatenate([np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]])), [len(term)]])
    shared = np.diff(first)[term] > 1  # the others only count in the sizes
    by_doc = np.argsort(doc[shared], kind="stable")
    terms = term[shared][by_doc]
    mine = np.concatenate([[0], np.cumsum(np.bincount(doc[shared], minlength=n))])

    linked, root, seen = np.zeros(n, np.int64), np.arange(n), np.zeros(n, bool)
    for start in range(n):
        waiting = [] if seen[start] else [start]
        seen[start] = True
        while waiting:
            i = waiting.pop()
            own = terms[mine[i] : mine[i + 1]]
            common = np.bincount(doc[ranges(first[own], first[own + 1] - first[own])], minlength=n)
            near = common >= threshold * (size[i] + size - common) - 1e-9
            near[i] = False
            if side is not None:
                near &= side != side[i]
            linked[i] = copies[near].sum()
            root[i] = start
            reached = np.flatnonzero(near & ~seen)
            seen[reached] = True
            waiting += reached.tolist()
    return linked, root


def _compared(groups: DataFrame, threshold: float) -> DataFrame:
    """``rep``, ``root`` and ``linked`` of texts sorted by component and pair of blocks."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            group = pa.Table.from_batches(rows).combine_chunks()
            rep = group["rep"].to_numpy()
            once = np.concatenate([[True], rep[1:] != rep[:-1]])  # rows that repeat id and text are one text
            group, rep = group.filter(pa.array(once)), rep[once]
            side = None if group["low"][0] == group["high"][0] else group["block"].to_numpy()
            linked, root = links(filled(group["text"].combine_chunks()), group["copies"].to_numpy(), threshold, side)
            found = linked > 0
            return pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (rep, rep[root], linked)], names=["rep", "root", "linked"])

        held, key = [], None
        for batch in batches:
            place = np.stack([batch.column(c).to_numpy() for c in ("component", "low", "high")], axis=1)
            cuts = [0, *(np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                if start == stop:
                    continue
                if held and tuple(place[start]) != key:
                    yield compared(held)
                    held = []
                key = tuple(place[start])
                held.append(batch.slice(start, stop - start))
        if held:
            yield compared(held)

    return groups.mapInArrow(compare, "rep long, root long, linked long")


def _meetings(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``rep`` and ``others``, the blocks that hold a text with which it shares a node, for the texts of groups of several blocks."""
    members = members.join(groups.where("blocks > 1").select("rep", "block"), "rep")
    held = small(kept(members.groupBy("node").agg(F.collect_set("block").alias("held")).where(F.size("held") > 1), "near-nodes"))
    return members.join(held, "node").groupBy("rep").agg(F.array_distinct(F.flatten(F.collect_set("held"))).alias("others"))


def _keys(text: Column) -> list[Column]:
    """128 bits that name a text."""
    return [F.xxhash64(F.lit(seed), text).alias(f"key{seed}") for seed in (1, 2)]


def _classified(docs: DataFrame, threshold: float, recall: float, id_col: str, text_col: str) -> DataFrame:
    """``near_duplicates`` with the texts' keys, and ``stays`` for the text with the smallest id of each class."""
    length = prefix_length(threshold, recall)
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), *_keys(text), F.octet_length(text).cast("long").alias("size"), F.monotonically_increasing_id().alias("row_no"))
    names = ["doc_id", "key1", "key2", "size", "row_no"]

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SIGNED_BYTES):
            found = nodes(filled(batch.column("text")), length)
            column = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, TRIES), pa.int32()), pa.array(found.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), column], names=[*names, "nodes"])

    thin = kept(rows.mapInArrow(signed, "doc_id long, key1 long, key2 long, size long, row_no long, nodes array<long>"), "near-rows")
    first = F.min(F.struct("doc_id", "row_no"))
    reps = thin.groupBy("key1", "key2").agg(first.alias("first"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("nodes").alias("nodes"))
    reps = kept(reps.select("key1", "key2", "first.doc_id", F.col("first.row_no").alias("rep"), "copies", "size", "nodes"), "near-texts")

    members = reps.select("rep", F.explode("nodes").alias("node"))
    shared = members.groupBy("node").agg(F.min("rep").alias("least"), F.max("rep").alias("most")).where("least < most")
    groups = components(members.join(shared, "node").select("rep", "least"))
    groups = reps.drop("nodes").join(groups.withColumnRenamed("id", "rep"), "rep")
    blocks = groups.groupBy("component").agg(F.ceil(F.greatest(F.sum("size") / BLOCK_BYTES, F.count("*") / BLOCK_TEXTS)).alias("blocks"))
    found = kept(groups.join(blocks, "component").withColumn("blocks", F.greatest("blocks", F.lit(1))).withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks"))), "near-groups")

    others = F.array_union(F.array("block"), F.coalesce("others", F.array().cast("array<long>"))).alias("others")
    met = found.join(_meetings(members, found), "rep", "left")
    wanted = small(kept(met.select("key1", "key2", F.col("doc_id").alias("_id"), "rep", "component", "copies", "block", others), "near-meetings"))
    texts = rows.join(wanted, (rows["key1"] == wanted["key1"]) & (rows["key2"] == wanted["key2"]) & F.col("doc_id").eqNullSafe(F.col("_id")))
    met = texts.select("component", "rep", "copies", "block", "text", F.explode("others").alias("other")).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "rep", "copies", "block", "text"
    )
    # Two blocks compare their texts with each other; each block's own texts are compared where it meets itself.
    compared = kept(_compared(met.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "rep"), threshold), "near-links")

    classes = components(compared.select("rep", "root")).withColumnsRenamed({"id": "rep", "component": "class"})
    linked = compared.groupBy("rep").agg(F.sum("linked").alias("linked"))
    texts = reps.select("key1", "key2", "doc_id", "rep", "copies").join(linked, "rep", "left").join(classes, "rep", "left").withColumn("class", F.coalesce("class", "rep"))
    smallest = texts.groupBy("class").agg(F.min(F.struct("doc_id", "rep")).alias("smallest"))
    texts = texts.join(smallest, "class").withColumn("n_links", F.col("copies") - 1 + F.coalesce("linked", F.lit(0)))
    texts = texts.select("key1", "key2", F.col("smallest.doc_id").alias("class_id"), "n_links", (F.col("smallest.rep") == F.col("rep")).alias("chosen"))
    found = thin.select("doc_id", "key1", "key2").join(texts, ["key1", "key2"])
    return found.withColumn("stays", F.col("chosen") & F.col("doc_id").eqNullSafe(F.col("class_id"))).drop("chosen")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows with a similarity of at least
    ``threshold``.  ``class_id`` is the smallest id that links lead to, the
    row's own if it has none; a null id is the smallest.  Words are compared as
    they are.  A text of fewer than five words is one shingle, so it is only
    like texts with the same words; null texts and texts without words are
    alike.  An empty table gives no rows.
    """
    return _classified(docs, threshold, recall, id_col, text_col).select("doc_id", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: of each group that links connect, the text with the smallest id.

    Rows that repeat both id and text are one document: they stay or go together.
    """
    going = _classified(docs, threshold, recall, id_col, text_col).where("NOT stays").select(F.col("doc_id").alias("_id"), "key1", "key2").distinct()
    going = small(kept(going, "near-going"))
    key1, key2 = _keys(F.coalesce(docs[text_col], F.lit("")))
    same = docs[id_col].cast("long").eqNullSafe(going["_id"]) & (key1 == going["key1"]) & (key2 == going["key2"])
    return docs.join(going, same, "left_anti")
