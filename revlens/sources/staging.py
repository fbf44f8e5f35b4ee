"""Staging: write intermediate tables to the cluster's shared folder.

A job that reads one derived table several times (the merged reviews feed
three outputs; the search index is probed several times) writes it once as
Parquet and reads it back.  That cuts the lineage, so a lost executor costs a
re-read rather than a re-run of the whole cleaning plan, and every consumer
sees the same rows.

The folder is the one the session names in ``spark.checkpoint.dir``, which
on a cluster must be shared storage reachable by every executor.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

# Codec of stored texts and their keys, which take much less room by it than by Parquet's usual one.
TEXT_CODEC = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's staged table."""
    return f"{checkpoint_root(spark)}/revlens/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, on any file system that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def stage_table(
    df: DataFrame,
    path: str | None = None,
    label: str = "stage",
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    Without ``path`` the table goes to a new folder under the checkpoint
    root.  ``partition_by`` lays files out by column values so later filters
    on them prune whole folders.  ``compression`` names the files' codec if it
    is to differ from the session's: ``TEXT_CODEC`` for tables full of text.
    """
    spark = df.sparkSession
    target = path or run_folder(spark, label)
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)
