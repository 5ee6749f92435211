"""Seeded, partition-independent pseudo-random numbers from row content.

``rand(seed)``, ``sample`` and ``randomSplit`` depend on how rows are spread
over partitions, so the same seed gives different rows on a different
cluster.  Here a row's random number is a hash of (seed, content, occurrence
index), which depends on nothing physical.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def content_hash(cols: list[str], salt: str) -> Column:
    """64-bit hash of the listed columns; null flags are hashed too so nulls never shift fields."""
    parts: list[Column] = [F.lit(salt)]
    for c in cols:
        parts.append(F.col(c))
        parts.append(F.col(c).isNull())
    return F.xxhash64(*parts)


def content_key(cols: list[str]) -> list[Column]:
    """A 128-bit content key (two independent 64-bit hashes), aliased _h1 and _h2."""
    return [content_hash(cols, "k1").alias("_h1"), content_hash(cols, "k2").alias("_h2")]


def seeded_uniform(seed: int, *cols: str | Column) -> Column:
    """A uniform number in (0, 1) from a seed and key columns (53 random bits)."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def poisson_counts(draws: int) -> Callable[..., Column]:
    """A function of (key, mean) giving an array of ``draws`` Poisson counts that the key determines."""
    import numpy as np

    @F.pandas_udf("array<bigint>")
    def counts(key: pd.Series, mean: pd.Series) -> pd.Series:
        return pd.Series([np.random.default_rng(k % 2**64).poisson(m, draws) for k, m in zip(key.tolist(), mean.tolist())])

    return counts
