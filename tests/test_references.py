"""Each job against its DuckDB statement over the same landed tables.

The odd tables carry nulls, repeated rows and repeated keys; sf0.01 is a
plain scale.  Rows are compared as multisets with doubles rounded to six
places.
"""

import pytest
from helpers import assert_same_rows

from revlens.plans import cleaning, deliveries, drilldown, pipeline, search, steps, summaries

MERGED = [
    ("clean_parquet_feed", cleaning.run_clean_parquet_feed, cleaning.CLEAN_PARQUET_FEED_SQL),
    ("canonical_reviews", cleaning.run_canonical_reviews, cleaning.CANONICAL_REVIEWS_SQL),
    ("customer_summary", summaries.run_customer_summary, summaries.CUSTOMER_SUMMARY_SQL),
    ("product_daily", summaries.run_product_daily, summaries.PRODUCT_DAILY_SQL),
    ("review_documents", search.run_review_documents, search.REVIEW_DOCUMENTS_SQL),
    ("search_title", search.run_search_title, search.SEARCH_TITLE_SQL),
    ("search_default", search.run_search_default, search.SEARCH_DEFAULT_SQL),
    ("search_title_and_body", search.run_search_title_and_body, search.SEARCH_TITLE_AND_BODY_SQL),
    ("top_k_hits", search.run_top_k_hits, search.TOP_K_HITS_SQL),
    ("lookup_stored_customer", pipeline.run_lookup_stored_customer, drilldown.LOOKUP_CUSTOMER_SQL),
    ("delivered_customers", deliveries.run_delivered_customers, summaries.CUSTOMER_SUMMARY_SQL),
    ("delivered_daily", deliveries.run_delivered_daily, summaries.PRODUCT_DAILY_SQL),
    ("search_stored_index", search.run_search_stored_index, search.TOP_K_HITS_SQL),
    ("search_reviews", search.run_search_reviews, search.SEARCH_REVIEWS_SQL),
    ("sort_results", drilldown.run_sort_results, drilldown.SORT_RESULTS_SQL),
    ("page_results", drilldown.run_page_results, drilldown.PAGE_RESULTS_SQL),
    ("select_hit", drilldown.run_select_hit, drilldown.SELECT_HIT_SQL),
    ("hits_with_customers", drilldown.run_hits_with_customers, drilldown.HITS_WITH_CUSTOMERS_SQL),
    ("hits_with_history", drilldown.run_hits_with_history, drilldown.HITS_WITH_HISTORY_SQL),
    ("lookup_customer", drilldown.run_lookup_customer, drilldown.LOOKUP_CUSTOMER_SQL),
    ("lookup_product", drilldown.run_lookup_product, drilldown.LOOKUP_PRODUCT_SQL),
    ("product_history", drilldown.run_product_history, drilldown.PRODUCT_HISTORY_SQL),
    ("rating_distribution", drilldown.run_rating_distribution, drilldown.RATING_DISTRIBUTION_SQL),
    ("verified_split", drilldown.run_verified_split, drilldown.VERIFIED_SPLIT_SQL),
    ("helpfulness_comparison", drilldown.run_helpfulness_comparison, drilldown.HELPFULNESS_COMPARISON_SQL),
    ("product_trend", drilldown.run_product_trend, drilldown.PRODUCT_TREND_SQL),
    ("product_trend_range", drilldown.run_product_trend_range, drilldown.PRODUCT_TREND_RANGE_SQL),
]

STEPS = [
    (name[4:], getattr(steps, name), getattr(steps, name[4:].upper() + "_SQL"))
    for name in sorted(dir(steps))
    if name.startswith("run_") and hasattr(steps, name[4:].upper() + "_SQL")
]


@pytest.mark.parametrize("name,job,sql", MERGED, ids=[c[0] for c in MERGED])
def test_merged_table_jobs(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


@pytest.mark.parametrize("name,job,sql", STEPS, ids=[c[0] for c in STEPS])
def test_single_steps(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
