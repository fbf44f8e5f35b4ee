"""Moderation verdicts: the current verdict of each checked review.

A review may be checked several times; the verdict that stands is the check
with the latest ``flagged_at``, ties going to the larger ``flag_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICT_COLUMNS = ["review_id", "is_fake", "reason", "flagged_at", "flag_id", "checks"]


def verdict_order(prefix: str = "") -> Column:
    """A struct that orders checks by time, then id, carrying the verdict."""
    return F.struct(
        F.col(f"{prefix}flagged_at").alias("flagged_at"),
        F.col(f"{prefix}flag_id").alias("flag_id"),
        F.col(f"{prefix}is_fake").alias("is_fake"),
        F.col(f"{prefix}reason").alias("reason"),
    )


def flag_verdicts(flags: DataFrame) -> DataFrame:
    """One row per review: its latest check's verdict and its number of checks.

    The latest check is the maximum of a (flagged_at, flag_id, ...) struct, so
    the aggregate keeps one small buffer per review and combines map-side;
    a review checked very often is not a hot reducer.
    """
    agg = flags.groupBy("review_id").agg(F.max(verdict_order()).alias("v"), F.count(F.lit(1)).alias("checks"))
    return agg.select(
        "review_id",
        F.col("v.is_fake").alias("is_fake"),
        F.col("v.reason").alias("reason"),
        F.col("v.flagged_at").alias("flagged_at"),
        F.col("v.flag_id").alias("flag_id"),
        "checks",
    )
