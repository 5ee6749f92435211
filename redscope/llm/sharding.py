"""Shards of nearly equal bytes and similar metadata: a k-d tree over the documents.

Each node of the tree is split at the weighted median, by bytes, of its widest
metadata dimension, until every leaf holds one shard's target bytes.  Medians
come from histograms that all tasks fill together and that are refined where
the median lies, so no task sorts or holds a node.  Equal texts are one point
of the tree and land in one shard.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redscope.llm.tables import gapless, kept

# A coordinate has VALUE_BITS of the dimension's value, then TIE_BITS of a hash, which order equal values.
VALUE_BITS, TIE_BITS = 20, 40
BIN_BITS = 16
# A median is refined until its bin holds at most this share of its node's bytes.
TOLERANCE = 0.0005


def _points(thin: DataFrame, categories: list[str]) -> tuple[DataFrame, int]:
    """One row per distinct text with its bytes and coordinates c0, c1, ...: each category, then the length."""
    firsts = [F.min(c).alias(c) for c in categories]
    cells = thin.groupBy("text_hash").agg(F.sum("size").alias("bytes"), F.max("size").alias("length"), *firsts)
    tie = F.shiftrightunsigned("text_hash", 64 - TIE_BITS)
    values = [F.shiftrightunsigned(F.xxhash64(F.coalesce(c, F.lit(""))), 64 - VALUE_BITS) for c in categories]
    values.append((F.log2("length") * (1 << VALUE_BITS) / 64).cast("long"))
    coordinates = [(F.shiftleft(v, TIE_BITS) + tie).alias(f"c{i}") for i, v in enumerate(values)]
    return cells.select("text_hash", "bytes", F.lit(0).alias("node"), *coordinates), len(values)


def _table(spark: SparkSession, rows: list[tuple[int, ...]], names: str) -> DataFrame:
    """A small table of integers, one row per tree node."""
    return F.broadcast(spark.sql(f"SELECT * FROM VALUES {', '.join('(' + ', '.join(f'{v}L' for v in row) + ')' for row in rows)} AS t({names})"))


def _cuts(points: DataFrame, nodes: dict[int, dict]) -> dict[int, int]:
    """The coordinate at which each node is split, so that the left part holds its share of the bytes."""
    open_, cuts = dict(nodes), {}
    upto = Window.partitionBy("node").orderBy("bin")
    while open_:
        table = _table(points.sparkSession, [(n, x["dim"], x["low"], x["shift"], x["wanted"]) for n, x in open_.items()], "node, dim, low, shift, wanted")
        value = F.coalesce(*[F.when(F.col("dim") == i, F.col(c)) for i, c in enumerate(c for c in points.columns if c[0] == "c")])
        at = F.expr("shiftright(value - low, cast(shift AS int))")
        placed = points.join(table, "node").withColumn("value", value).withColumn("bin", at).where(f"bin BETWEEN 0 AND {(1 << BIN_BITS) - 1}")
        # At most 2**BIN_BITS bins per node; the driver gets the one that holds the median.
        bins = placed.groupBy("node", "wanted", "bin").agg(F.sum("bytes").alias("held")).withColumn("upto", F.sum("held").over(upto))
        for row in bins.where("upto >= wanted").groupBy("node").agg(F.min(F.struct("bin", "held", "upto")).alias("median")).collect():
            n, (bin_, held, reached) = row["node"], row["median"]
            x = open_[n]
            x["wanted"] -= reached - held
            x["low"] += bin_ << x["shift"]
            if x["shift"] == 0 or held <= TOLERANCE * x["bytes"]:
                # The median bin goes to the side that it serves better.
                cuts[n] = x["low"] + (1 << x["shift"]) if 2 * x["wanted"] >= held else x["low"]
                del open_[n]
            else:
                x["shift"] = max(0, x["shift"] - BIN_BITS)
    return cuts


def shard(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    categories: tuple[str, ...] = ("source", "lang"),
) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard.

    Give the number of shards, or ``target_bytes`` for each.  A document's
    size is its text's UTF-8 bytes plus 1, so null and empty texts count as 1.
    Null metadata is a value of its own.  Shards differ by about the largest
    group of equal texts.  An empty table gives no rows.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    text = F.coalesce(text_col, F.lit(""))
    metadata = [F.col(c).cast("string").alias(f"m{i}") for i, c in enumerate(categories)]
    thin = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"), *metadata)
    thin = kept(thin.withColumn("row_no", F.monotonically_increasing_id()), "shard-rows")
    points, dims = _points(thin, [f"m{i}" for i in range(len(categories))])
    points = kept(points, "shard-points")

    total = points.agg(F.sum("bytes")).first()[0] or 0
    leaves = {0: shards or max(1, ceil(total / target_bytes))}  # shards below each node
    scale: list[int] = []
    while any(n > 1 for n in leaves.values()):
        bounds = [f(f"c{i}").alias(f"{k}{i}") for i in range(dims) for k, f in (("low", F.min), ("high", F.max))]
        stats = points.groupBy("node").agg(F.sum("bytes").alias("bytes"), *bounds).collect()  # a row per node
        nodes = {}
        for row in stats:
            widths = [row[f"high{i}"] - row[f"low{i}"] for i in range(dims)]
            scale = scale or [max(w, 1) for w in widths]
            if (n := leaves[row["node"]]) > 1:
                dim = max(range(dims), key=lambda i: widths[i] / scale[i])
                shift = max(0, widths[dim].bit_length() - BIN_BITS)
                nodes[row["node"]] = {"dim": dim, "low": row[f"low{dim}"], "shift": shift, "bytes": row["bytes"], "wanted": row["bytes"] * (n // 2) // n}
        if not nodes:  # what is left to split holds no document
            break
        # A node becomes nodes 2n and 2n+1; a finished leaf becomes 2n.
        cuts = _cuts(points, {n: dict(x) for n, x in nodes.items()})
        table = _table(points.sparkSession, [(n, nodes[n]["dim"], cuts[n]) for n in nodes], "node, dim, cut")
        value = F.coalesce(*[F.when(F.col("dim") == i, F.col(f"c{i}")) for i in range(dims)])
        right = F.coalesce((value >= F.col("cut")).cast("int"), F.lit(0))
        moved = points.join(table, "node", "left").withColumn("node", (F.col("node") * 2 + right).cast("int"))
        points = kept(moved.drop("dim", "cut"), "shard-points")
        leaves = {2 * n + side: (k - k // 2 if side else k // 2) if k > 1 else k for n, k in leaves.items() for side in ((0, 1) if k > 1 else (0,))}

    order = sorted(leaves)
    numbers = _table(points.sparkSession, [(n, sum(leaves[m] for m in order[:i])) for i, n in enumerate(order)], "node, shard")
    placed = points.join(numbers, "node").select("text_hash", F.col("shard").cast("int").alias("shard"))
    rows = thin.join(placed, "text_hash").select("doc_id", "size", "text_crc32", "shard", "row_no")
    return gapless(rows, "shard", "slot").drop("row_no")
