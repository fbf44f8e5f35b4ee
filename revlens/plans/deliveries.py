"""Summary tables that grow with each delivery of reviews, without reading earlier reviews again.

A delivery is summarised by itself into counts and sums, which add up: the
tables are what all deliveries' rows of a key come to.  Reviews that an earlier
delivery had are left out by their keys, so repeats don't count twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.expressions import narrow_count
from revlens.operators import summaries
from revlens.operators.search import document_key
from revlens.plans.cleaning import run_canonical_reviews
from revlens.sources.schemas import CANONICAL_COLUMNS
from revlens.sources.staging import path_exists, run_folder, stage_table

# Columns of the stored partial tables that add up over deliveries.
_CUSTOMER_SUMS = [*summaries.STAR_COLUMNS, "total_purchase", "verified_purchase", "helpful_votes"]
_DAILY_SUMS = ["stars", "total_reviews"]

# Columns that the summaries are made of.
_SUMMARISED = ["customer_id", "product_id", "review_date", "star_rating", "verified_purchase", "helpful_votes"]


def keyed_reviews(reviews: DataFrame) -> DataFrame:
    """The columns that summaries need, with a ``review_key`` of 16 bytes over all columns in place of the texts."""
    return reviews.select(F.unhex(document_key(CANONICAL_COLUMNS)).alias("review_key"), *_SUMMARISED)


def add_delivery(reviews: DataFrame, path: str, name: str) -> None:
    """Add canonical ``reviews``, or their :func:`keyed_reviews`, to the summaries stored at ``path``, which are begun if there are none.

    ``name`` can be used once.  The review keys are written last; if a run
    fails before that, remove the delivery's folders and add it again.
    """
    # Copies are told by their key alone, so the join below finds the rows where they already lie.
    keyed = (reviews if "review_key" in reviews.columns else keyed_reviews(reviews)).dropDuplicates(["review_key"])
    if path_exists(reviews.sparkSession, f"{path}/keys"):
        keyed = keyed.join(reviews.sparkSession.read.parquet(f"{path}/keys").select("review_key"), "review_key", "left_anti")
    new = stage_table(keyed, label="delivery")
    counts = [*summaries.star_histogram(), summaries.customer_review_count(), summaries.customer_verified_count(), summaries.customer_helpful_votes()]
    new.groupBy("customer_id").agg(*counts).write.parquet(f"{path}/customers/delivery={name}")
    daily = new.groupBy("product_id", "review_date").agg(F.sum("star_rating").alias("stars"), summaries.daily_review_count())
    daily.write.parquet(f"{path}/daily/delivery={name}")
    new.select("review_key").write.parquet(f"{path}/keys/delivery={name}")


def delivered_customers(spark: SparkSession, path: str) -> DataFrame:
    """The customer summary over all deliveries."""
    sums = spark.read.parquet(f"{path}/customers").groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in _CUSTOMER_SUMS])
    return sums.select("customer_id", *[narrow_count(F.col(c)).alias(c) for c in _CUSTOMER_SUMS])


def delivered_daily(spark: SparkSession, path: str) -> DataFrame:
    """The daily product history over all deliveries."""
    sums = spark.read.parquet(f"{path}/daily").groupBy("product_id", "review_date").agg(*[F.sum(c).alias(c) for c in _DAILY_SUMS])
    mean = F.try_divide(F.col("stars").cast("double"), F.col("total_reviews"))
    return sums.select("product_id", "review_date", mean.alias("avg_rating"), narrow_count(F.col("total_reviews")).alias("total_reviews"))


def _two_deliveries(spark: SparkSession, tables_dir: str) -> str:
    """Earlier years first, then everything, as if the latest year came with a full copy of the feed."""
    reviews, path = stage_table(keyed_reviews(run_canonical_reviews(spark, tables_dir)), label="keyed-reviews"), run_folder(spark, "deliveries")
    latest = reviews.agg(F.max(F.year("review_date"))).first()[0]
    add_delivery(reviews.where(F.year("review_date") < F.lit(latest)), path, "earlier")
    add_delivery(reviews, path, "latest")
    return path


def run_delivered_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered_customers(spark, _two_deliveries(spark, tables_dir))


def run_delivered_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered_daily(spark, _two_deliveries(spark, tables_dir))
