"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts are equal when they are identical after lower-casing A-Z only; a null
text counts as empty.  Each step marks the values that occur more than once in
a bitmap of fixed size, which every task receives.  The next, dearer step runs
only on rows whose value is marked, so only documents that share length and
prefix with another one are hashed in full, and no text is shuffled to find
that out.  A bitmap can mark a value too many, never one too few.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redscope.llm.tables import kept

PREFIX_CHARS = 256
# 2**26 marks are at most 8 MiB in 2,048 rows, whatever the input.
BITMAP_BITS = 26


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else unchanged."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _place(value: Column) -> Column:
    return F.pmod(value, F.lit(1 << BITMAP_BITS)) + 1


def _repeated(values: DataFrame, name: str) -> DataFrame:
    """Bitmap rows that mark each hash in column ``value`` which occurs more than once."""
    twice = values.where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    place = _place(F.col("value"))
    bits = twice.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    return kept(bits, name)


def _marked(df: DataFrame, value: str, bitmap: DataFrame, out: str) -> DataFrame:
    """Keep ``value`` where the bitmap marks it, as column ``out``; null elsewhere."""
    place = _place(F.col(value))
    bit = F.bitmap_bit_position(place)
    joined = df.join(F.broadcast(bitmap), F.bitmap_bucket_number(place) == F.col("bucket"), "left")
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return joined.withColumn(out, F.when(F.getbit(byte, (bit % 8).cast("int")) == 1, F.col(value))).drop("bucket", "bits")


def _with_content_hash(rows: DataFrame) -> DataFrame:
    """Add ``content``: the full hash of ``text`` where another row may hold an equal text, else null."""
    sized = rows.withColumn("_length", F.xxhash64(F.octet_length("text")))
    lengths = _repeated(sized.select(F.col("_length").alias("value")), "dedup-lengths")
    sized = _marked(sized, "_length", lengths, "_same_length")
    prefix = F.xxhash64("_same_length", lower_ascii(F.substring("text", 1, PREFIX_CHARS)))
    started = sized.withColumn("_prefix", F.when(F.col("_same_length").isNotNull(), prefix))
    prefixes = _repeated(started.select(F.col("_prefix").alias("value")), "dedup-prefixes")
    started = _marked(started, "_prefix", prefixes, "_same_prefix")
    full = F.when(F.col("_same_prefix").isNotNull(), F.sha2(lower_ascii(F.col("text")), 256))
    return started.withColumn("content", full).drop("_length", "_same_length", "_prefix", "_same_prefix")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per input row: ``doc_id``, the ``carry`` columns, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest id stays; a null id is the
    smallest.  If rows repeat that id, exactly one of them has ``kept`` true.
    Null and empty texts form one group.  An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), F.struct(F.lit(0), *[c.alias(k) for k, c in (carry or {}).items()]).alias("carried"))
    thin = kept(_with_content_hash(rows).drop("text").withColumn("row_no", F.monotonically_increasing_id()), "dedup-rows")
    same = thin.where("content IS NOT NULL")
    groups = same.groupBy("content").agg(F.max(F.struct("doc_id", "row_no")).alias("last"), F.count("*").alias("group_size")).where("group_size > 1")
    flagged = same.join(kept(groups, "dedup-groups"), "content", "left")
    repeated = F.col("group_size").isNotNull()
    extra = [F.col(f"carried.{k}").alias(k) for k in carry or {}]
    found = flagged.select(
        "doc_id",
        *extra,
        F.when(repeated, F.col("last.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (~repeated | (F.col("last.row_no") == F.col("row_no"))).alias("kept"),
    )
    alone = thin.where("content IS NULL").select("doc_id", *extra, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    return alone.unionByName(found)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one per group of equal texts.

    The row with the largest id stays.  Rows that repeat id and text are told
    apart by a hash of their other columns.  Copies are combined before the
    shuffle, so a group of any size costs one row per task.
    """
    rows = docs.select(F.coalesce(text_col, F.lit("")).alias("text"), F.struct(F.col(id_col).alias("id"), F.xxhash64(*_plain(docs))).alias("rank"), F.struct("*").alias("doc"))
    hashed = _with_content_hash(rows).select("content", "rank", "doc")
    alone = hashed.where("content IS NULL").select("doc.*")
    best = hashed.where("content IS NOT NULL").groupBy("content").agg(F.max_by("doc", "rank").alias("doc"))
    return alone.unionByName(best.select("doc.*"))


def _plain(docs: DataFrame) -> list[str]:
    """The columns that can be hashed."""
    return [f"`{f.name}`" for f in docs.schema.fields if "map" not in f.dataType.simpleString() and "variant" not in f.dataType.simpleString()]
