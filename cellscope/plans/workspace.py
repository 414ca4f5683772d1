"""Where jobs keep the tables and reports they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (the same folder Spark uses to cut lineage), in a
sub-folder per input location, so reruns over the same inputs replace
their own earlier output and runs over other inputs never touch it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


class WorkspaceNotConfigured(RuntimeError):
    """No shared folder is configured for job output."""


def shared_dir(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir to a folder shared by all executors")
    return base.rstrip("/")


def input_tag(root: str) -> str:
    """A short stable tag for an input location."""
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def work_path(spark: SparkSession, root: str, *parts: str) -> str:
    """``<shared>/cellscope/<input tag>/<parts...>``."""
    return "/".join([shared_dir(spark), "cellscope", input_tag(root), *parts])
