"""Where jobs keep tables they write: curated tables, stream checkpoints and
backfill output.

The location is the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir`` or the SparkContext checkpoint directory). Only a
local-mode session with neither set gets a fresh folder of its own, because
there every executor shares the one machine's disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Bumped when the layout of stored tables or stream checkpoints changes, so a
# new version never resumes from state it cannot read.
LAYOUT_VERSION = "v3"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session, setting one up in
    local mode when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "tables and stream state are kept there"
        )
    local = tempfile.mkdtemp(prefix="slopewise-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def saved(frame: DataFrame) -> DataFrame:
    """The same rows, read back from a new table in the checkpoint folder.

    That cuts the lineage: a lost executor costs no earlier work. Unlike
    ``checkpoint()``, it runs the plan once, and Spark knows the table's size."""
    path = f"{checkpoint_root(frame.sparkSession)}/saved-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` over the tables at ``source``.

    The same job over the same tables always gets the same folder, which is
    what lets a stopped backfill or stream resume where it left off.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(_strip_scheme_dir(checkpoint_root(spark)), "slopewise", LAYOUT_VERSION, job, digest)


def _strip_scheme_dir(root: str) -> str:
    # SparkContext checkpoint dirs come back as URIs with a random child folder;
    # tables live beside that child so that they survive a new context.
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.dirname(root.rstrip("/")) if _looks_random(root) else root


def _looks_random(root: str) -> bool:
    tail = os.path.basename(root.rstrip("/"))
    return len(tail) == 36 and tail.count("-") == 4
