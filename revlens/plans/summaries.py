"""Summary plans over the merged review table.

``customer_summary`` answers how each customer rates and how many of their
reviews are verified; ``product_daily`` gives each product's per-day mean
rating and review count.  Both are single aggregations with map-side
combining.
"""

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import summaries as ops
from revlens.plans.cleaning import CANONICAL_REVIEWS_SQL, run_canonical_reviews


def run_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.customer_summary(run_canonical_reviews(spark, tables_dir))


def run_product_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_daily(run_canonical_reviews(spark, tables_dir))


# Per-customer rating profile over the merged review table.
CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id,
       count(*) FILTER (WHERE star_rating = 1)::INTEGER AS one_star,
       count(*) FILTER (WHERE star_rating = 2)::INTEGER AS two_star,
       count(*) FILTER (WHERE star_rating = 3)::INTEGER AS three_star,
       count(*) FILTER (WHERE star_rating = 4)::INTEGER AS four_star,
       count(*) FILTER (WHERE star_rating = 5)::INTEGER AS five_star,
       count(star_rating)::INTEGER AS total_purchase,
       count(*) FILTER (WHERE verified_purchase)::INTEGER AS verified_purchase,
       coalesce(sum(helpful_votes), 0)::INTEGER AS helpful_votes
FROM ({CANONICAL_REVIEWS_SQL})
GROUP BY customer_id
"""

# Per-product, per-day mean rating and review count.
PRODUCT_DAILY_SQL = f"""
SELECT product_id, review_date, avg(star_rating) AS avg_rating, count(star_rating)::INTEGER AS total_reviews
FROM ({CANONICAL_REVIEWS_SQL})
GROUP BY product_id, review_date
"""
