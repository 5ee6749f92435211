"""The corpus jobs applied to the tables of a data folder, with digests of their outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redscope.config import fresh_work_dir
from redscope.llm import blob_ledger, exact_dedup, lexical_search, mixing, packing, quality_classifier, quality_rules, repeated_passages, sharding, similarity_join, token_files, whitening
from redscope.llm.tables import read

# A document is kept from this probability of good quality on.
QUALITY_THRESHOLD = 0.3


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, each ended by id 1, into sequences of 2,048 tokens with lexical neighbours together."""
    pieces = packing.pack(read(spark, data_dir, "documents"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents, each ended by id 2, to a token file and return what a reader finds there."""
    path = fresh_work_dir(spark, "token-file")
    token_files.write_token_file(read(spark, data_dir, "documents"), path, end_id=2)
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents replicated so that each source's share is its size to the power 0.5, in random order."""
    return mixing.mix_sources(read(spark, data_dir, "documents")).select("doc.*", "copy")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 8 shards of nearly equal bytes and similar source, language and length."""
    shards = sharding.shard(read(spark, data_dir, "documents"), shards=8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when texts that differ only in the case of A-Z are merged, with the text's digest."""
    text = F.coalesce("text", F.lit(""))
    digest = {"text_sha256": F.sha2(exact_dedup.lower_ascii(text), 256)}
    flags = exact_dedup.mark_duplicates(read(spark, data_dir, "documents"), carry=digest)
    return flags.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source, with the counts behind it."""
    return quality_rules.judge(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "symbol_ratio", "dup_line_ratio", "repeat_ratio", "word_length"
    )


def _held_out(doc_id: str) -> Column:
    """A fifth of the ids, which no model is fitted on."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0, F.lit(False))


def quality_model(spark: SparkSession, data_dir: str) -> quality_classifier.Model:
    """The compression classifier fitted on the labelled documents outside the held-out fifth."""
    labels = read(spark, data_dir, "labels").where(~_held_out("doc_id"))
    return quality_classifier.fit(read(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, and the decision at ``QUALITY_THRESHOLD``."""
    scored = quality_classifier.score(read(spark, data_dir, "documents").select("doc_id", "text"), quality_model(spark, data_dir))
    return scored.select("doc.doc_id", _held_out("doc.doc_id").alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates and how many documents it is directly linked to."""
    return similarity_join.near_duplicates(read(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without the passages of earlier documents, and the digest of that text."""
    found = repeated_passages.remove_repeated_passages(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=20)


# The kinds of secrets whose spans are counted and digested; the scan finds more.
BASE_KINDS = ("assign", "access", "hex")


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """The secrets in each document; given a ledger, only texts that it does not hold yet are scanned."""
    found = blob_ledger.scan(read(spark, data_dir, "documents"), ledger or fresh_work_dir(spark, "blob-ledger"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, one row each."""
    found = whitening.whiten(read(spark, data_dir, "embeddings"), components=4)
    parts = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return parts.select(F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"), F.col("explained")[F.col("place")].alias("explained"), "identity_error")
