"""Staging, relational and file sinks, the constraint report and the batch build."""

import os

import pytest
from pyspark.sql import functions as F

from revlens.operators.summaries import customer_summary, product_daily
from revlens.plans.cleaning import run_canonical_reviews
from revlens.plans.pipeline import ConstraintViolation, build
from revlens.sources.constraints import check_constraints
from revlens.sources.sinks import CUSTOMER_COLUMN_TYPES, read_jdbc, rows_of_keys, write_jdbc, write_keyed_table
from revlens.sources.staging import stage_table


def test_stage_round_trip(spark, sf0001, scratch):
    canonical = run_canonical_reviews(spark, sf0001)
    staged = stage_table(canonical, path=os.path.join(scratch, "reviews"))
    assert staged.exceptAll(canonical).count() == 0 and canonical.exceptAll(staged).count() == 0
    with pytest.raises(Exception):
        stage_table(canonical, path=os.path.join(scratch, "reviews"))


def test_jdbc_round_trip_with_embedded_database(spark, sf0001):
    # An in-memory embedded database lives inside this JVM, which is only
    # meaningful in local mode; on a cluster the URL points at a real server.
    url = "jdbc:derby:memory:revlens_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    summary = customer_summary(run_canonical_reviews(spark, sf0001))
    write_jdbc(summary, url, "CUSTOMER_SUMMARY", properties=props, column_types=CUSTOMER_COLUMN_TYPES, partitions=2)
    back = read_jdbc(spark, url, "CUSTOMER_SUMMARY", props)
    back = back.select([F.col(c).alias(c.lower()) for c in back.columns])
    assert back.exceptAll(summary).count() == 0 and summary.exceptAll(back).count() == 0
    one = summary.first().customer_id
    assert read_jdbc(spark, url, "CUSTOMER_SUMMARY", props, where=f"CUSTOMER_ID = '{one}'").count() == 1


def test_keyed_table_is_bucketed_by_key(spark, sf0001, scratch):
    summary = customer_summary(run_canonical_reviews(spark, sf0001))
    stored = write_keyed_table(summary, os.path.join(scratch, "customers"), "customer_id", 4)
    assert stored.count() == summary.count()
    ids = write_keyed_table(summary.select("customer_id"), os.path.join(scratch, "ids"), "customer_id", 4)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = stored.join(ids, "customer_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan


def test_lookup_reads_only_the_buckets_of_its_keys(spark, sf0001, scratch):
    summary = customer_summary(run_canonical_reviews(spark, sf0001))
    stored = write_keyed_table(summary, os.path.join(scratch, "customers"), "customer_id", 8)
    some = summary.select("customer_id").limit(1).collect()[0][0]
    for ids, pruned in (([some, some, None, "unknown"], True), ([f"no{i}" for i in range(20)] + [some], False)):
        found = rows_of_keys(stored, "customer_id", spark.createDataFrame([(i,) for i in ids], "customer_id string"), 8)
        assert [r.customer_id for r in found.collect()] == [some]
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert ("SelectedBucketsCount: 8 out of 8" not in plan and "SelectedBucketsCount" in plan) == pruned


def test_constraint_report_finds_duplicates_nulls_and_long_ids(spark):
    # Made-up summary rows with deliberate key problems.
    customers = spark.createDataFrame(
        [("C1", 1, 0, 0, 0, 0, 1, 1, 0), ("C1", 0, 1, 0, 0, 0, 1, 0, 0), (None, 0, 0, 0, 0, 0, 0, 0, 0), ("X" * 51, 0, 0, 0, 0, 0, 0, 0, 0)],
        "customer_id string, one_star int, two_star int, three_star int, four_star int, five_star int, "
        "total_purchase int, verified_purchase int, helpful_votes int",
    )
    daily = spark.createDataFrame([("P1", None, float("nan"), 1)], "product_id string, review_date date, avg_rating double, total_reviews int")
    report = {(r.table_name, r.rule): r.violations for r in check_constraints(customers, daily).collect()}
    assert report[("customer_summary", "duplicate_keys")] == 1
    assert report[("customer_summary", "null_keys")] == 1
    assert report[("customer_summary", "long_ids")] == 1
    assert report[("product_daily", "null_keys")] == 1
    assert report[("product_daily", "null_avg_rating")] == 1


def test_build_publishes_and_reruns_with_overwrite(spark, sf0001, scratch):
    canonical = run_canonical_reviews(spark, sf0001)
    out = os.path.join(scratch, "build")
    first = build(canonical, out)
    n = first.customer_summary.count()
    assert first.report.where("violations > 0").count() == 0
    again = build(canonical, out, mode="overwrite")
    assert again.customer_summary.count() == n
    assert again.product_daily.exceptAll(product_daily(canonical)).count() == 0
    assert set(os.listdir(out)) >= {"reviews", "customer_summary", "product_daily", "documents", "index"}


def test_build_refuses_to_publish_broken_tables(spark, scratch):
    # A made-up review table whose customer id is too long to store.
    rows = [("C" * 60, "P1", "t", "c", 5, 0, True, "h", "b", None)]
    bad = spark.createDataFrame(rows, "customer_id string, product_id string, product_title string, product_category string, star_rating int, "
                                "helpful_votes int, verified_purchase boolean, review_headline string, review_body string, review_date date")
    with pytest.raises(ConstraintViolation):
        build(bad, os.path.join(scratch, "bad"))


def test_conform_fills_omitted_counters_with_zero(spark):
    from revlens.sources.schemas import CUSTOMER_SUMMARY
    from revlens.sources.sinks import conform_to_schema

    # Made-up partial summary rows.
    partial = spark.createDataFrame([(3, "C1")], "five_star long, customer_id string")
    row = conform_to_schema(partial, CUSTOMER_SUMMARY).first()
    assert list(row.asDict()) == [f.name for f in CUSTOMER_SUMMARY.fields]
    assert (row.customer_id, row.five_star, row.one_star, row.helpful_votes) == ("C1", 3, 0, 0)


def test_counts_beyond_the_stored_type_do_not_fail_the_summary(spark):
    # Made-up reviews of a customer with very many votes.
    rows = spark.range(3).selectExpr("'C1' AS customer_id", "5 AS star_rating", "2000000000 AS helpful_votes", "true AS verified_purchase")
    assert customer_summary(rows).first().helpful_votes == 2**31 - 1
