"""Physical-plan checks: the jobs stay JVM-side and shuffle only where needed."""

import re

from revlens.operators.summaries import customer_summary, product_daily
from revlens.plans import cleaning, steps
from revlens.plans.search import load_documents, ranked_hits
from revlens.sources.staging import stage_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_summaries_shuffle_once_after_partial_aggregation(spark, sf0001):
    reviews = stage_table(cleaning.run_canonical_reviews(spark, sf0001), label="plan-test")
    for summary in (customer_summary(reviews), product_daily(reviews)):
        summary.count()
        plan = summary._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert "partial_" in plan


def test_marketplace_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(steps.run_filter_marketplace(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(marketplace,US\)", plan)


def test_scans_read_only_needed_columns(spark, sf0001):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(customer_summary(cleaning.run_clean_parquet_feed(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    for unused in ("product_parent", "total_votes", "vine", "year"):
        assert unused not in schema


def test_stored_index_lookup_reads_only_the_folders_of_its_words(spark, sf0001, scratch):
    """A word lies in one of 64 folders, so a search for one word opens only files of that folder."""
    from revlens.operators.search import _asked_for, add_to_index, prepare_searches, read_index

    add_to_index(load_documents(spark, sf0001), scratch, "all")
    queries = spark.createDataFrame([(1, "notebook", None, 10)], "query_id long, title_query string, body_query string, depth long")
    found = _asked_for(read_index(spark, scratch).titles, prepare_searches(queries).terms_of("title"))
    assert found.count() > 0
    assert re.search(r"PartitionFilters: \[[^\]]*\(shard#\d+ = \d+\)", plan_of(found))


def test_words_are_counted_without_a_shuffle(spark):
    from revlens.operators.search import build_index, term_postings

    docs = spark.createDataFrame([("a", "red red lamp", "it works, it does")], "doc_key string, product_title string, review_body string")
    for counted in (term_postings(docs), build_index(docs).documents):
        assert "Exchange" not in plan_of(counted)


def test_matches_are_not_stored(spark, monkeypatch):
    """Forty searches match all of 500 titles; only those titles that can be hits may be written or ranked."""
    from revlens.operators import search

    # Numbered titles, made up for the test.
    docs = spark.createDataFrame([(f"k{i:03d}", f"lamp {'x ' * (i % 50)}n{i}", "works " * (i % 7 + 1)) for i in range(500)], "doc_key string, product_title string, review_body string")
    queries = spark.createDataFrame([(i, f"lamp n{i}", "works", 2) for i in range(40)], "query_id long, title_query string, body_query string, depth long")
    sizes, stage = {}, search.stage_table

    def counting(df, *args, label="stage", **options):
        staged = stage(df, *args, label=label, **options)
        sizes[label] = staged.count()
        return staged

    monkeypatch.setattr(search, "stage_table", counting)
    assert ranked_hits(docs, queries).count() == 80
    assert max(sizes.values()) <= 500


def test_deliveries_leave_texts_behind(spark, sf0001, scratch, monkeypatch):
    from revlens.plans import deliveries

    reviews = cleaning.run_canonical_reviews(spark, sf0001)
    staged = []
    monkeypatch.setattr(deliveries, "stage_table", lambda df, **options: staged.append(df.columns) or stage_table(df, **options))
    deliveries.add_delivery(reviews, scratch, "first")
    assert staged and not {"review_body", "product_title", "review_headline"} & set(staged[0])
    assert deliveries.delivered_daily(spark, scratch).count() == product_daily(reviews).count()


def test_delivery_keys_are_short_and_moved_once(spark, sf0001, scratch, monkeypatch):
    """A review is known by 16 bytes, and a repeated delivery is dealt out by them once, for its copies and for earlier deliveries."""
    from revlens.plans import deliveries

    reviews = stage_table(deliveries.keyed_reviews(cleaning.run_canonical_reviews(spark, sf0001)), label="keyed-reviews")
    assert len(reviews.first()["review_key"]) == 16
    deliveries.add_delivery(reviews, scratch, "first")
    plans = []
    monkeypatch.setattr(deliveries, "stage_table", lambda df, **options: plans.append(plan_of(df)) or stage_table(df, **options))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        deliveries.add_delivery(reviews.union(reviews), scratch, "again")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plans[0].count("Exchange hashpartitioning") == 2
    assert spark.read.parquet(f"{scratch}/keys").count() == reviews.count()
