"""Summaries, profiles and chart series on small hand-built review rows.

The reviews below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from revlens.operators.summaries import customer_summary, partition_by_key, product_daily
from revlens.plans.cleaning import run_canonical_reviews
from revlens.sources.schemas import CANONICAL_REVIEW

D1 = dt.date(2017, 3, 1)
D3 = dt.date(2017, 3, 3)


def review(customer="C1", product="P1", stars=4, votes=1, verified=True, day=D1, body="ok"):
    return (customer, product, "Title", "Cat", stars, votes, verified, "Head", body, day)


@pytest.fixture()
def reviews(spark):
    rows = [
        review(stars=1, body="a"), review(stars=5, body="b"), review(stars=7, verified=False, body="c"),
        review(customer="C2", product="P2", stars=4, day=D1, votes=3),
        review(customer="C2", product="P2", stars=5, day=D1, body="x"),
        review(customer="C2", product="P2", stars=1, day=D3, body="y"),
    ]
    return spark.createDataFrame(rows, CANONICAL_REVIEW)


def test_product_daily_is_per_day_without_gap_filling(reviews):
    rows = {(r.review_date, r.avg_rating, r.total_reviews) for r in product_daily(reviews).where("product_id = 'P2'").collect()}
    assert rows == {(D1, 4.5, 2), (D3, 1.0, 1)}


def test_summaries_account_for_every_review(spark, sf001):
    canonical = run_canonical_reviews(spark, sf001)
    n = canonical.count()
    assert customer_summary(canonical).agg({"total_purchase": "sum"}).first()[0] == n
    assert product_daily(canonical).agg({"total_reviews": "sum"}).first()[0] == n


def test_heavy_keys_are_split_and_others_stay_whole(spark):
    """One key has half of all rows, one is null; no partition is over twice the mean."""
    rows = spark.range(8000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 101 > 0 THEN concat('k', id % 397) END AS name")
    dealt = partition_by_key(rows, "name", 10).withColumn("part", F.spark_partition_id())
    sizes = [r["count"] for r in dealt.groupBy("part").count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 2 * 800 and sum(sizes) == 8000
    spread = {r.name: r.parts for r in dealt.groupBy("name").agg(F.count_distinct("part").alias("parts")).collect()}
    assert spread.pop("hot") >= 5 and set(spread.values()) == {1}
    assert partition_by_key(rows.limit(0), "name").count() == 0
