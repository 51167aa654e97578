"""Where a job that writes puts its outputs when the caller does not say.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``, in a fresh folder per run, so runs never collide
and every executor can reach them.
"""

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A path under the shared root that no other run uses."""
    return f"{shared_root(spark)}/farelake/{label}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"
