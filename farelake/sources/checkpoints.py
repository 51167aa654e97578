"""Reliable checkpoints in the shared folder the cluster names in ``spark.checkpoint.dir``."""

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make the session's ``spark.checkpoint.dir`` the SparkContext's checkpoint folder if it has none."""
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    context.setCheckpointDir(root)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there.

    Every later use sees the same rows, even where recomputing the plan
    could give a different split (a range partitioner's sampled bounds),
    and a lost executor does not send the job back to its inputs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
