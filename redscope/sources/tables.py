"""Readers for the tables the jobs work on.

Tables live as Parquet files (``<dir>/<name>.parquet``).  Each reader selects
the declared columns by name, so the scan reads only what a job uses and a
table with extra columns still works.  Raw text logs (headerless CSV, plain
or gzip) are read with a fixed schema; a record with too few or too many
fields counts as missing all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from redscope.schemas import (
    ALERT,
    AUTH_COLUMNS,
    AUTH_RAW,
    AUTH_SAMPLE,
    FEATURE_WEIGHTS,
    REDTEAM_COLUMNS,
    REDTEAM_RAW,
    TRIAGE,
)

AUTH_LOG = "auth_log"
REDTEAM_KEYS = "redteam_keys"
AUTH_SAMPLE_TABLE = "auth_sample"
ALERT_QUEUE = "alert_queue"
TRIAGE_LOG = "triage_log"
FEATURE_WEIGHTS_TABLE = "feature_weights"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, name, schema.fieldNames())
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def require_columns(df: DataFrame, name: str, columns: list[str]) -> None:
    """Raise one ``ValueError`` that names every missing column."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")


def read_to_score(spark: SparkSession, data_dir: str, name: str, schema: StructType, features: list[str]) -> DataFrame:
    """All of a table's own columns; only the features must be there, so a label is optional."""
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, name, features)
    declared = {f.name: f.dataType for f in schema.fields if f.name in features}
    return df.select(*[F.col(f"`{c}`").cast(declared[c]).alias(c) if c in declared else F.col(f"`{c}`") for c in df.columns])


def auth_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, AUTH_LOG, AUTH_RAW)


def redteam_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, REDTEAM_KEYS, REDTEAM_RAW)


def auth_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, AUTH_SAMPLE_TABLE, AUTH_SAMPLE)


def alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, ALERT_QUEUE, ALERT)


def triage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, TRIAGE_LOG, TRIAGE)


def feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, FEATURE_WEIGHTS_TABLE, FEATURE_WEIGHTS)


# A field in double quotes may hold separators, line feeds and doubled quotes; blanks belong to their field.
TEXT_OPTIONS = {
    "header": "false", "multiLine": "true", "lineSep": "\n", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# Packing a text log harder takes more time than writing its rows, and saves about a third of the space.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_CORRUPT = "_corrupt_record"


def _text_schema(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(_CORRUPT, StringType(), True)])


def _records(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parsed records; one with a wrong number of fields has only nulls, so that the quality gates reject it."""
    bad = F.col(_CORRUPT).isNotNull()
    return df.select(*[F.when(~bad, F.col(c)).alias(c) for c in columns])


def read_auth_text(spark: SparkSession, path: str) -> DataFrame:
    """A headerless comma-separated authentication log (``.gz`` is decompressed by extension).

    Every field stays text, and empty fields arrive as null.  Records end with
    a line feed; an empty line is no record.  A quoted field may hold line
    feeds, so a file cannot be cut and is read by one task: deliver a large log
    in many files, or ingest it to Parquet once.
    """
    reader = spark.read.schema(_text_schema(AUTH_RAW)).options(**TEXT_OPTIONS, columnNameOfCorruptRecord=_CORRUPT)
    return _records(reader.csv(path), AUTH_COLUMNS)


def stream_auth_text(spark: SparkSession, folder: str, max_files: int) -> DataFrame:
    """The records of text logs as they arrive in a folder or below it, read like ``read_auth_text``."""
    reader = spark.readStream.schema(_text_schema(AUTH_RAW)).options(
        **TEXT_OPTIONS, columnNameOfCorruptRecord=_CORRUPT, recursiveFileLookup="true", maxFilesPerTrigger=str(max_files))
    return _records(reader.csv(folder), AUTH_COLUMNS)


def read_redteam_text(spark: SparkSession, path: str) -> DataFrame:
    """A headerless comma-separated red-team key list (time, user, source, destination)."""
    reader = spark.read.schema(_text_schema(REDTEAM_RAW)).options(**TEXT_OPTIONS, columnNameOfCorruptRecord=_CORRUPT)
    return _records(reader.csv(path), REDTEAM_COLUMNS)
