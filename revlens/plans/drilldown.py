"""Drill-down plans: from dashboard picks and profile requests to profiles.

A pick resolves, through its search's ranked results and the viewer's sort
and page, to one hit; the hit's author leads to a customer summary and its
product to a daily history.  Profile requests look customers and products
up directly, with an optional date range for the product series.

Jobs that need several outputs of the merged review table stage it once.
"""

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import profiles, results
from revlens.operators import summaries as summary_ops
from revlens.plans.cleaning import run_canonical_reviews, run_merge_feeds
from revlens.plans.search import PICKED_RESULTS_SQL, asked_depths, search_reviews, staged_documents
from revlens.plans.summaries import CUSTOMER_SUMMARY_SQL, PRODUCT_DAILY_SQL
from revlens.sources.feeds import read_table
from revlens.sources.staging import TEXT_CODEC, stage_table

# Columns describing a pick's resolved hit.
PICK_COLUMNS = ["selection_id", "query_id", "page", "row_on_page", "position", "rank", "doc_key", "customer_id", "product_id"]


def staged_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_table(run_merge_feeds(spark, tables_dir), label="canonical-reviews", compression=TEXT_CODEC)


def sorted_results(spark: SparkSession, tables_dir: str, canonical: DataFrame | None = None) -> DataFrame:
    """Each pick's result table in the pick's sort order, long enough for the deepest page picked from its search."""
    picks = read_table(spark, tables_dir, "hit_selections")
    requests = read_table(spark, tables_dir, "search_requests").join(picks.select("query_id").distinct(), "query_id", "left_semi")
    found = search_reviews(staged_documents(spark, tables_dir, canonical), requests, depths=asked_depths(picks))
    return results.sort_results(found, picks)


def run_sort_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pick's result table in the pick's sort order."""
    return sorted_results(spark, tables_dir).select("selection_id", "query_id", "position", "rank", "doc_key", "customer_id", "product_id")


def run_page_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows on each pick's displayed page."""
    page = results.page_results(sorted_results(spark, tables_dir))
    return page.select("selection_id", "query_id", "page", "row_in_page", "position", "rank", "doc_key")


def picked_hits(spark: SparkSession, tables_dir: str, canonical: DataFrame | None = None) -> DataFrame:
    return results.select_hit(sorted_results(spark, tables_dir, canonical)).select(*PICK_COLUMNS)


def run_select_hit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hit each pick points at."""
    return picked_hits(spark, tables_dir)


def staged_picks(spark: SparkSession, tables_dir: str, canonical: DataFrame) -> DataFrame:
    """Resolved picks, computed once: they feed both the id filter and the final join."""
    return stage_table(picked_hits(spark, tables_dir, canonical), label="picked-hits")


def run_hits_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each picked hit with its author's rating profile."""
    canonical = staged_reviews(spark, tables_dir)
    picks = staged_picks(spark, tables_dir, canonical)
    authors = profiles.reviews_of(canonical, picks, "customer_id")
    return profiles.hits_with_customers(picks, summary_ops.customer_summary(authors))


def run_hits_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily history rows of the products of picked hits."""
    canonical = staged_reviews(spark, tables_dir)
    picks = staged_picks(spark, tables_dir, canonical)
    picked_products = profiles.reviews_of(canonical, picks, "product_id")
    return profiles.hits_with_history(picks, summary_ops.product_daily(picked_products))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_requests")


def run_lookup_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = _requests(spark, tables_dir)
    reviews = profiles.reviews_of(run_canonical_reviews(spark, tables_dir), requests, "customer_id")
    return profiles.lookup_customers(summary_ops.customer_summary(reviews), requests)


def _requested_daily(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    reviews = profiles.reviews_of(run_canonical_reviews(spark, tables_dir), requests, "product_id")
    return summary_ops.product_daily(reviews)


def run_lookup_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = _requests(spark, tables_dir)
    return profiles.lookup_products(_requested_daily(spark, tables_dir, requests), requests)


def run_product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = _requests(spark, tables_dir)
    return profiles.product_history(_requested_daily(spark, tables_dir, requests), requests)


def run_rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.rating_distribution(summary_ops.customer_summary(run_canonical_reviews(spark, tables_dir)))


def run_verified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.verified_split(summary_ops.customer_summary(run_canonical_reviews(spark, tables_dir)))


def run_helpfulness_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.helpfulness_comparison(summary_ops.customer_summary(run_canonical_reviews(spark, tables_dir)))


def run_product_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.product_trend(summary_ops.product_daily(run_canonical_reviews(spark, tables_dir)))


def run_product_trend_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = _requests(spark, tables_dir)
    trend = profiles.product_trend(_requested_daily(spark, tables_dir, requests))
    return profiles.product_trend_range(trend, requests)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.


def _sort_key_sql(i: int) -> str:
    spec = f"sort_by[{i + 1}]"
    cases = " ".join(
        f"WHEN '{c}' THEN "
        + (f"lpad(CAST(CAST({c} AS BIGINT) + 2147483648 AS VARCHAR), 10, '0')" if c == "star_rating" else f"CAST({c} AS VARCHAR)")
        for c in results.TABLE_COLUMNS
    )
    key = f"CASE {spec}.column_id {cases} END"
    return (
        f"CASE WHEN lower({spec}.direction) = 'asc' THEN {key} END ASC NULLS LAST, "
        f"CASE WHEN lower({spec}.direction) = 'desc' THEN {key} END DESC NULLS LAST"
    )


# Each pick's results in its own sort order, 0-based positions.
SORT_RESULTS_SQL = f"""
WITH res AS ({PICKED_RESULTS_SQL}),
picks AS (SELECT DISTINCT ON (selection_id) * FROM hit_selections),
pairs AS (SELECT p.selection_id, p.sort_by, p.page, p.row_on_page, r.* FROM picks p JOIN res r USING (query_id))
SELECT selection_id, query_id,
       row_number() OVER (PARTITION BY selection_id ORDER BY {', '.join(_sort_key_sql(i) for i in range(len(results.TABLE_COLUMNS)))}, rank) - 1
         AS position,
       rank, doc_key, customer_id, product_id
FROM pairs
"""

# The hit each pick points at.
SELECT_HIT_SQL = f"""
WITH ordered AS ({SORT_RESULTS_SQL.replace("SELECT selection_id, query_id,", "SELECT selection_id, query_id, page, row_on_page,", 1)})
SELECT selection_id, query_id, page, row_on_page, position, rank, doc_key, customer_id, product_id
FROM ordered
WHERE page >= 0 AND row_on_page >= 0 AND row_on_page < 10 AND position = page * 10 + row_on_page
"""

# Rows on each pick's displayed page.
PAGE_RESULTS_SQL = f"""
WITH ordered AS ({SORT_RESULTS_SQL.replace("SELECT selection_id, query_id,", "SELECT selection_id, query_id, page,", 1)})
SELECT selection_id, query_id, page, position - page * 10 AS row_in_page, position, rank, doc_key
FROM ordered WHERE position >= page * 10 AND position < page * 10 + 10
"""

# Picked hits with their authors' summaries.
HITS_WITH_CUSTOMERS_SQL = f"""
SELECT h.customer_id, h.selection_id, s.* EXCLUDE (customer_id)
FROM ({SELECT_HIT_SQL}) h LEFT JOIN ({CUSTOMER_SUMMARY_SQL}) s USING (customer_id)
"""

# Daily rows of the picked products.
HITS_WITH_HISTORY_SQL = f"""
SELECT * FROM ({PRODUCT_DAILY_SQL}) d WHERE product_id IN (SELECT product_id FROM ({SELECT_HIT_SQL}))
"""

# Summary rows of requested customers.
LOOKUP_CUSTOMER_SQL = f"""
SELECT r.customer_id, r.request_id, s.* EXCLUDE (customer_id)
FROM profile_requests r JOIN ({CUSTOMER_SUMMARY_SQL}) s USING (customer_id)
"""

# Daily rows of requested products.
LOOKUP_PRODUCT_SQL = f"""
SELECT r.product_id, r.request_id, d.review_date, d.avg_rating, d.total_reviews
FROM profile_requests r JOIN ({PRODUCT_DAILY_SQL}) d USING (product_id)
"""

# Requested products' histories in date order.
PRODUCT_HISTORY_SQL = f"""
SELECT r.request_id, r.product_id, row_number() OVER (PARTITION BY r.request_id ORDER BY d.review_date) - 1 AS day_index,
       d.review_date, d.avg_rating, d.total_reviews AS total
FROM profile_requests r JOIN ({PRODUCT_DAILY_SQL}) d USING (product_id)
"""

# Count and share of each star level per customer.
RATING_DISTRIBUTION_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL}),
b AS (
  SELECT customer_id, 1 AS stars, one_star AS n, one_star + two_star + three_star + four_star + five_star AS t FROM s
  UNION ALL SELECT customer_id, 2, two_star, one_star + two_star + three_star + four_star + five_star FROM s
  UNION ALL SELECT customer_id, 3, three_star, one_star + two_star + three_star + four_star + five_star FROM s
  UNION ALL SELECT customer_id, 4, four_star, one_star + two_star + three_star + four_star + five_star FROM s
  UNION ALL SELECT customer_id, 5, five_star, one_star + two_star + three_star + four_star + five_star FROM s
)
SELECT customer_id, stars, n, n / nullif(t, 0) AS share FROM b
"""

# Verified and not-verified counts and shares per customer.
VERIFIED_SPLIT_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL})
SELECT customer_id, 'Verified' AS label, verified_purchase AS n, verified_purchase / nullif(total_purchase, 0) AS share FROM s
UNION ALL
SELECT customer_id, 'Not Verified', total_purchase - verified_purchase,
       (total_purchase - verified_purchase) / nullif(total_purchase, 0) FROM s
"""

# Review count beside helpful votes per customer.
HELPFULNESS_COMPARISON_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL})
SELECT customer_id, 'Total Purchase' AS label, total_purchase AS value FROM s
UNION ALL SELECT customer_id, 'Helpful Votes', helpful_votes FROM s
"""

# Both daily series per product, as doubles.
PRODUCT_TREND_SQL = f"""
WITH d AS ({PRODUCT_DAILY_SQL})
SELECT product_id, review_date, 'avg_rating' AS metric, avg_rating AS value FROM d
UNION ALL SELECT product_id, review_date, 'total', total_reviews::DOUBLE FROM d
"""

# Requested products' series within their date ranges.
PRODUCT_TREND_RANGE_SQL = f"""
SELECT r.request_id, r.product_id, t.review_date, t.metric, t.value
FROM profile_requests r JOIN ({PRODUCT_TREND_SQL}) t USING (product_id)
WHERE (r.range_start IS NULL OR t.review_date >= r.range_start) AND (r.range_end IS NULL OR t.review_date <= r.range_end)
"""
