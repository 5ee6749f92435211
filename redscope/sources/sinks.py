"""Output guards and sinks.

Every job that writes refuses an output path equal to (or inside, or
containing) one of its inputs: an ``overwrite`` onto the path being read
deletes the input before it is read.  Outputs are written with Spark's
job-level commit, so a failed job leaves no partial table behind.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame


def _norm(path: str) -> str:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return os.path.realpath(parsed.path if parsed.scheme else path).rstrip("/")
    return f"{parsed.scheme}://{parsed.netloc}{os.path.normpath(parsed.path)}".rstrip("/")


def ensure_distinct_paths(output: str, *inputs: str) -> None:
    """Raise ``ValueError`` when ``output`` equals, contains or lies inside an input path."""
    out = _norm(output)
    for given in inputs:
        if given is None:
            continue
        inp = _norm(given)
        if out == inp or out.startswith(inp + "/") or inp.startswith(out + "/"):
            raise ValueError(f"output path {output!r} must differ from input path {given!r}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists",
                fmt: str = "parquet", options: dict | None = None) -> None:
    writer = df.write.mode(mode).format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_document(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-row record as a JSON document (one file); null fields are written as null."""
    df.coalesce(1).write.mode(mode).option("ignoreNullFields", "false").json(path)
