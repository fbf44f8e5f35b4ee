"""Streaming moderation verdicts, upserted by review id.

Verdicts arrive in no particular time order.  The state store keeps, per
review, the check with the latest ``flagged_at`` (ties to the larger
``flag_id``) and the number of checks; a stored verdict is replaced only by
a later check.  Each micro-batch emits the reviews whose verdict or count
changed, and the changelog's latest row per review is the current verdict.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.moderation import verdict_order
from revlens.sources.schemas import REVIEW_FLAGS
from revlens.sources.staging import run_folder
from revlens.streaming.changelog import run_to_completion
from revlens.streaming.sources import read_table_stream


def verdict_updates(flags: DataFrame) -> DataFrame:
    """Running verdict per review: latest check's fields and the check count."""
    agg = flags.groupBy("review_id").agg(F.max(verdict_order()).alias("v"), F.count(F.lit(1)).alias("checks"))
    return agg.select(
        "review_id",
        F.col("v.is_fake").alias("is_fake"),
        F.col("v.reason").alias("reason"),
        F.col("v.flagged_at").alias("flagged_at"),
        F.col("v.flag_id").alias("flag_id"),
        "checks",
    )


def run_stream_flag_verdicts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Current verdicts.  A second call with the same ``run_dir`` reads only what landed since."""
    run = run_dir or run_folder(spark, "stream-flag-verdicts")
    flags = read_table_stream(spark, tables_dir, "review_flags", REVIEW_FLAGS)
    return run_to_completion(verdict_updates(flags), f"{run}/changes", f"{run}/checkpoint", ["review_id"])
