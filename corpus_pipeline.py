"""Prepare a training corpus: filter, deduplicate, mix and pack the documents of a data folder.

Each stage takes (spark, docs, data_dir) and returns a table.  ``run`` writes it
as Parquet to the session's shared work folder and reads it back as the next
stage's ``docs``, so a lost executor costs only its running tasks.

In every stage a null text counts as empty, null ids and sources are values of
their own, and an empty table gives an empty one.  All stages but the last keep
every column of ``docs``, whatever its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redscope.llm import exact_dedup, mixing, packing, quality_classifier, similarity_join
from redscope.llm.queries import QUALITY_THRESHOLD, quality_model
from redscope.llm.tables import kept, read

END_ID = 1


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the compression classifier accepts, by their whole texts.

    The classifier learns from the folder's labelled documents.  Rows with
    equal texts stay or go together.
    """
    scored = quality_classifier.score(docs, quality_model(spark, data_dir))
    return scored.where(F.col("score") >= QUALITY_THRESHOLD).select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that differ at most in the case of A-Z: the one with the largest id.

    If rows repeat that id too, one of them stays.
    """
    return exact_dedup.drop_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group that near duplicates connect, the document with the smallest id.

    Rows that repeat id and text are one document: they stay or go together.
    """
    return similarity_join.drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents replicated to the target mix of sources, in random order.

    A document may come out several times or not at all.
    """
    return mixing.mix_sources(docs).select("doc.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents that fill the training sequences; an empty text is just the end id."""
    return packing.pack(docs, end_id=END_ID)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("source mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences of the folder's ``documents``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
