"""Secret scans with a ledger of scanned contents.

A text is known by its SHA-256 digest.  The ledger, a Parquet table on shared
storage, holds the findings of every content under every version of the rules
that has scanned it.  A scan digests all texts, runs the rules only over
contents that the ledger does not hold for the current rules, one copy each,
and joins the findings back to every path that ever held the content.  A later
scan of a grown corpus therefore costs only its new texts, and changed rules
form a new version that starts afresh.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redscope.llm.tables import SMALL_ROWS, kept
from redscope.llm.text import filled, slices

SPANS = "array<struct<kind:string,start:int,end:int>>"


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
)


def version(rules: tuple[Rule, ...]) -> str:
    """A name for the rules that changes whenever one of them does."""
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def find(text: str, rules: list[tuple[Rule, re.Pattern]]) -> list[dict]:
    """The spans of all secrets in a text, in code points, by start and then by the order of the rules."""
    spans = []
    for place, (rule, pattern) in enumerate(rules):
        for match in pattern.finditer(text):
            if match.end(rule.group) - match.start(rule.group) >= rule.least:
                spans.append((match.start(), place, match.end()))
    return [{"kind": rules[place][0].kind, "start": start, "end": end} for start, place, end in sorted(spans)]


def _scanned(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches, "text"):
            found = [find(text, compiled) for text in filled(batch.column("text")).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(found, kind)], names=["blob", "spans"])

    return texts.mapInArrow(scan, f"blob binary, spans {SPANS}")


def read_ledger(spark: SparkSession, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, spans): each content scanned with these rules, once even if two scans at a time both met it."""
    try:
        found = spark.read.schema(f"blob binary, spans {SPANS}").parquet(f"{ledger}/rules={version(rules)}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], f"blob binary, spans {SPANS}")  # these rules have scanned nothing yet
    return found.dropDuplicates(["blob"])


def _same_version(left: DataFrame, right: DataFrame) -> Column:
    return left["path"].eqNullSafe(right["path"]) & (left["blob"] == right["blob"])


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, path_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(path, spans): the secrets in every text, found in the ledger after it took in the new contents.

    One row per row of ``docs``, also without secrets and for repeated paths.
    A null text is empty.  Only the path and the text are read.
    """
    spark = docs.sparkSession
    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(F.col(path_col).alias("path"), F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    versions = kept(texts.select("path", "blob"), "blob-paths")
    unseen = kept(versions.groupBy("blob").agg(F.min("path").alias("path")).join(read_ledger(spark, ledger, rules), "blob", "left_anti"), "unseen-blobs")
    # The new contents or the others are often few: then no text is shuffled to tell them apart.
    seen = kept(versions.join(unseen, _same_version(versions, unseen), "left_anti"), "seen-versions")
    few_new, few_seen = (part.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS for part in (unseen, seen))
    if few_seen and not few_new:
        new = texts.join(F.broadcast(seen), _same_version(texts, seen), "left_anti")
    else:
        new = texts.join(F.broadcast(unseen) if few_new else unseen, _same_version(texts, unseen), "left_semi")
    _scanned(new.select("blob", "text"), rules).write.mode("append").parquet(f"{ledger}/rules={version(rules)}")
    secrets = read_ledger(spark, ledger, rules).where(F.size("spans") > 0)
    return versions.join(secrets, "blob", "left").select("path", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
