"""Moderation plans: current verdicts, and account groups worth checking."""

from pyspark.sql import DataFrame, SparkSession

from revlens.operators.bursts import coordinated_ratings
from revlens.operators.cleaning import keyed_dedup
from revlens.operators.moderation import flag_verdicts
from revlens.sources.feeds import read_table


def run_flag_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_verdicts(read_table(spark, tables_dir, "review_flags"))


def run_coordinated_rating_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-star reviews of account groups, with each review's current verdict if it was checked."""
    reviews = read_table(spark, tables_dir, "market_reviews").where("review_id IS NOT NULL")
    reviews = reviews.select("review_id", "customer_id", "product_id", "star_rating", "review_date")
    found = coordinated_ratings(keyed_dedup(reviews, ["review_id"], reviews.columns))
    return found.join(run_flag_verdicts(spark, tables_dir).select("review_id", "is_fake"), "review_id", "left")


# Latest verdict per review and its number of checks.
FLAG_VERDICTS_SQL = """
SELECT review_id, arg_max(is_fake, (flagged_at, flag_id)) AS is_fake, arg_max(reason, (flagged_at, flag_id)) AS reason,
       max(flagged_at) AS flagged_at, arg_max(flag_id, (flagged_at, flag_id)) AS flag_id, count(*)::BIGINT AS checks
FROM review_flags
GROUP BY review_id
"""
