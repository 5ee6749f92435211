"""Quality rules whose thresholds follow the data of each language and source.

Every document gets counts of its words, symbols, repeated lines and repeated
phrases.  Mergeable quantile sketches of these measures, one per language and
source, set how far a document may lie above what is usual there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redscope.llm.tables import kept, small
from redscope.llm.text import filled, mixed, slices, split_words, window_hashes

PHRASE = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = r"[#*$%&|<>]"
# Measures, and how far above the usual range a document may lie in any group.
SLACK = {"symbol_ratio": 0.02, "dup_line_ratio": 0.2, "repeat_ratio": 0.1, "word_length": 3.0}
# The usual range ends this many times the distance between the quartiles above the upper quartile.
FENCE = 3.0
# Values within this factor count as equal in a quantile sketch.
STEP = 1.01
# A group with fewer documents takes the thresholds of its language, or else of all documents.
MIN_GROUP = 100

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text."""
    words = split_words(texts)
    n = len(texts)

    def summed(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[words.bounds])

    chars = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    symbols = pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy(zero_copy_only=False)

    lines = pc.split_pattern(texts, "\n")
    encoded = pc.dictionary_encode(lines.values)
    wordy = (pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy(zero_copy_only=False) > 0)[encoded.indices.to_numpy(zero_copy_only=False)]
    line_doc = np.repeat(np.arange(n), np.diff(lines.offsets.to_numpy()))
    distinct = np.unique((line_doc * max(len(encoded.dictionary), 1) + encoded.indices.to_numpy(zero_copy_only=False))[wordy])
    dup_lines = np.bincount(line_doc[wordy], minlength=n) - np.bincount(distinct // max(len(encoded.dictionary), 1), minlength=n)

    # Phrases of one text are equal when their 64-bit hashes are; the text's number is part of the hash.
    doc = np.repeat(np.arange(n), np.diff(words.bounds))
    hashes = window_hashes(mixed(words.codes.astype(np.uint64) + np.uint64(1)), PHRASE)
    start = np.flatnonzero(doc[: len(hashes)] == doc[PHRASE - 1 :])
    _, place, found = np.unique(mixed(hashes[start] + mixed(doc[start].astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True)
    again = start[found[place] > 1]
    change = np.zeros(len(doc) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + PHRASE, -1)
    covered = np.cumsum(change[:-1]) > 0
    return dict(zip(_COUNTS, (np.diff(words.bounds), summed(chars[words.codes]), summed(symbols[words.codes]), dup_lines, summed(covered)), strict=True))


def _counted(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by the counts."""
    others = [c for c in rows.columns if c != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = count_batch(filled(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in others] + [pa.array(v, pa.int64()) for v in counts.values()], names=others + list(counts))

    schema = rows.drop("text").schema
    for name in _COUNTS:
        schema = schema.add(name, "long")
    return rows.mapInArrow(count, schema)


def _quartiles(sketches: DataFrame, *by: str) -> DataFrame:
    """Merge sketches by the given columns: ``n`` documents per measure, and the ``low`` and ``high`` quartile."""
    merged = sketches.groupBy(*by, "measure", "step").agg(F.sum("n").alias("n"))
    all_steps = Window.partitionBy(*by, "measure")
    placed = merged.withColumns({"below": F.sum("n").over(all_steps.orderBy("step")), "all": F.sum("n").over(all_steps)})
    value = F.coalesce(F.pow(F.lit(STEP), F.col("step")), F.lit(0.0))
    low, high = (F.min(F.when(F.col("below") >= q * F.col("all"), value)) for q in (0.25, 0.75))
    return placed.groupBy(*by, "measure").agg(F.first("all").alias("n"), low.alias("low"), high.alias("high"))


def thresholds(measured: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Per ``lang`` and ``source`` the highest value of each measure that passes.

    A sketch counts the values between powers of ``STEP``, so its quantiles are
    exact to that factor, and sketches merge by adding counts.  The same
    documents give the same thresholds in any order.
    """
    step = {m: F.when(F.col(m) > 0, F.ceil(F.log(F.col(m)) / math.log(STEP)).cast("int")) for m in SLACK}  # null: zero
    values = F.array(*[F.struct(F.lit(m).alias("measure"), step[m].alias("step")) for m in SLACK])
    sketches = kept(measured.select("lang", "source", F.inline(values)).groupBy("lang", "source", "measure", "step").agg(F.count("*").alias("n")), "quality-sketches")
    own = _quartiles(sketches, "lang", "source")
    language = _quartiles(sketches, "lang").select(F.col("lang").alias("_lang"), "measure", F.struct("n", "low", "high").alias("language"))
    overall = _quartiles(sketches).select("measure", F.struct("low", "high").alias("overall"))
    groups = own.join(language.withColumnRenamed("measure", "_measure"), F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("measure") == F.col("_measure"))).drop("_measure")
    groups = groups.join(F.broadcast(overall), "measure")  # one row per measure

    def usual(name: str) -> Column:
        return F.when(F.col("n") >= min_group, F.col(name)).when(F.col("language.n") >= min_group, F.col(f"language.{name}")).otherwise(F.col(f"overall.{name}"))

    limit = usual("high") + FENCE * (usual("high") - usual("low"))
    limits = [F.max(F.when(F.col("measure") == m, limit + slack)).alias(f"max_{m}") for m, slack in SLACK.items()]
    return kept(groups.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(*limits), "quality-thresholds")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_group: int = MIN_GROUP) -> DataFrame:
    """One row per document: ``doc_id``, the counts, ``base_failed``, the measures and ``kept``.

    A document fails the base rules with fewer than ``MIN_WORDS`` words or with
    more than ``MAX_REPEATED_PERCENT`` percent of its words in repeated phrases;
    a null or empty text fails.  The other documents of a language and source
    set its thresholds, if there are at least ``min_group`` of them; else those of
    its language do, or of all documents.  Null languages and sources are values of their own.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    counted = kept(_counted(rows), "quality-counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    words = F.greatest("n_words", F.lit(1))
    measured = counted.withColumns({
        "base_failed": failed,
        "symbol_ratio": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_ratio": F.col("n_dup_lines") * MIN_WORDS / words,
        "repeat_ratio": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    })
    limits = small(thresholds(measured.where("NOT base_failed"), min_group))
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    over = F.lit(False)
    for measure in SLACK:
        over = over | F.coalesce(F.col(measure) > F.col(f"max_{measure}"), F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & ~over).drop("_lang", "_source")
