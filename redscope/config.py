"""Defaults shared by the jobs, and the session-level work folder.

Jobs that write tables (ingest, preparation, model training, streaming sinks)
put their outputs under a folder the caller names.  When a caller does not
name one, the jobs use a fresh sub-folder of the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage every
executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Preparation parameters (negative-to-positive ratio, hard cap, sampling seed).
NEGATIVE_RATIO = 20
MAX_NEGATIVES = 100_000
SEED = 42

# Evaluation parameters.
DEFAULT_THRESHOLD = 0.5
TARGET_RECALL = 0.90
TEST_FRACTION = 0.25

# A key list or lookup table is broadcast only when a bounded count proves it
# holds at most this many rows; beyond it the join is a shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000
# A broadcast key list must also hold at most this many bytes of text, since
# account names can be hundreds of characters long.
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024

# Exact ranking metrics run one ordered window over distinct-score cells when
# there are at most this many; beyond it the cells are range-bucketed first.
SINGLE_WINDOW_CELL_LIMIT = 200_000

# New files that a stream takes into one micro-batch; a backlog is spread over several.
STREAM_FILES_PER_BATCH = 1000

# Hours after a window's end until its alert count is reported as final.
LATE_ALERT_HOURS = 6

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context) is used when present.  Without it a local session works below its
    warehouse folder, and a session on a cluster is refused.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/redscope-checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/redscope-work/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the configured shared checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(f"{root}/redscope-checkpoints")
    return sc.getCheckpointDir()
