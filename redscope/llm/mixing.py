"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the output over
its share of the input.  Every document draws its number of copies from a
Poisson distribution with that mean, by inverting the distribution at a
uniform number hashed from the seed and the document.  The copies are then
dealt out at random over the whole output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redscope.llm.tables import kept, small

# Without explicit weights a source's share is its size to this power: below 1, small sources gain.
SIZE_POWER = 0.5


def repetition_rates(docs: DataFrame, source_col: str, text_col: str, weights: dict[str | None, float] | None, epochs: float) -> DataFrame:
    """Per source: ``rate`` (the mean number of copies) and ``cdf``, the distribution function at 0, 1, 2, ..."""
    size = F.octet_length(F.coalesce(text_col, F.lit(""))) + 1
    sizes = kept(docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).cast("double").alias("size")), "mix-sizes")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(SIZE_POWER)))
    else:
        if any(w < 0 for w in weights.values()):
            raise ValueError("target weights must not be negative")
        given = F.lit(0.0)
        for name, weight in weights.items():
            given = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(given)
        weighted = sizes.withColumn("weight", given)
    total = weighted.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if total["size"] and not total["weight"]:
        raise ValueError("no source of the table has a positive target weight")
    rates = weighted.withColumn("rate", F.lit(epochs * (total["size"] or 0.0)) * F.col("weight") / F.lit(total["weight"] or 1.0) / F.col("size"))
    # Beyond this many copies the probability left is below the resolution of the uniform number.
    most = F.ceil(F.col("rate") + 10 * F.sqrt("rate") + 25)
    steps = rates.select("source", "rate", F.explode(F.sequence(F.lit(0).cast("long"), most)).alias("k"))
    upto = Window.partitionBy("source").orderBy("k")
    log_factorial = F.sum(F.log(F.greatest("k", F.lit(1)))).over(upto)
    log_p = F.when(F.col("k") == 0, -F.col("rate")).otherwise(F.col("k") * F.log("rate") - F.col("rate") - log_factorial)
    summed = steps.withColumn("log_p", log_p).withColumn("cdf", F.sum(F.coalesce(F.exp("log_p"), F.lit(0.0))).over(upto))
    return kept(summed.groupBy("source", "rate").agg(F.array_sort(F.collect_list("cdf")).alias("cdf")), "mix-rates")


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    epochs: float = 1.0,
    seed: int = 42,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The documents replicated to the target mix, shuffled: all input columns in ``doc``, and ``copy`` from 0.

    ``weights`` maps a source to its target share of the output bytes; shares
    are normalised, and a source without a weight is left out.  The default
    gives each source its size to the power ``SIZE_POWER``.  The output holds
    ``epochs`` times the input's bytes on average.  A null source is a source
    of its own.  Rows that repeat id and text draw the same number of copies.
    An empty table gives no rows.
    """
    rates = small(repetition_rates(docs, source_col, text_col, weights, epochs))
    drawn = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    uniform = F.shiftrightunsigned(drawn, 11) / F.lit(float(1 << 53))
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("_source"), uniform.alias("uniform"), F.xxhash64(F.lit(seed), drawn, F.monotonically_increasing_id()).alias("place"))
    rows = rows.join(rates, F.col("_source").eqNullSafe(F.col("source")))
    counted = rows.withColumn("copies", F.size(F.filter("cdf", lambda c: c <= F.col("uniform")))).where("copies > 0")
    copies = counted.select("doc", "place", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    return copies.withColumn("place", F.xxhash64("place", "copy")).repartition("place").sortWithinPartitions("place").select("doc", "copy")
