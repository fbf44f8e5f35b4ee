"""Single cleaning and formatting steps applied to whole landed tables.

The composed plans chain these steps; running one alone over a full table
shows what that step keeps, drops or derives, which is how data issues are
traced to a rule.  Each job has a DuckDB statement of the same result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import expressions as fx
from revlens.operators import cleaning as ops
from revlens.operators import summaries as sums
from revlens.plans.cleaning import (
    CANONICAL_REVIEWS_SQL,
    JSON_FEED_RENAMES,
    JSON_FEED_RESIDUE_CHECKED,
    PARQUET_DROPPED,
    PARQUET_REQUIRED,
    load_catalog_records,
    load_review_records,
    run_canonical_reviews,
)
from revlens.sources.feeds import read_table
from revlens.sources.schemas import CANONICAL_COLUMNS, REVIEW_RECORD_FIELDS


# Parquet-feed columns outside the canonical table, last in the dedup order.
FEED_ONLY_COLUMNS = ["product_parent", "total_votes", "vine", "year"]


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "market_reviews")


def _renamed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rename_columns(load_review_records(spark, tables_dir).select(*REVIEW_RECORD_FIELDS), JSON_FEED_RENAMES)


def _filled_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = _renamed_records(spark, tables_dir).select(
        "customer_id",
        "product_id",
        "star_rating",
        fx.cast_votes(F.col("helpful_votes")).alias("helpful_votes"),
        "verified_purchase",
        "review_headline",
        "review_body",
        "unixReviewTime",
    )
    return ops.fill_defaults(typed, {"helpful_votes": 0, "verified_purchase": False, "review_headline": ops.MISSING_HEADLINE})


def run_scan_parquet_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed(spark, tables_dir)


def run_scan_json_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_catalog_records(spark, tables_dir)


def run_scan_json_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_review_records(spark, tables_dir)


def run_filter_marketplace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.filter_marketplace(_feed(spark, tables_dir))


def run_require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.require_columns(_feed(spark, tables_dir), PARQUET_REQUIRED)


def run_require_complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.require_complete_rows(load_catalog_records(spark, tables_dir).select("asin", "main_cat", "title"))


def run_drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.drop_columns(_feed(spark, tables_dir), PARQUET_DROPPED)


def run_select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.select_columns(load_catalog_records(spark, tables_dir), ["asin", "main_cat", "title"])


def run_rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _renamed_records(spark, tables_dir)


def run_filter_catalog_residue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.filter_residue(load_catalog_records(spark, tables_dir).select("asin", "main_cat", "title"), ["asin", "main_cat", "title"])


def run_fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _filled_records(spark, tables_dir)


def run_filter_review_residue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.filter_residue(_filled_records(spark, tables_dir), JSON_FEED_RESIDUE_CHECKED)


def run_dedup_by_review_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir).where(F.col("review_id").isNotNull())
    return ops.keyed_dedup(feed, ["review_id"], [*CANONICAL_COLUMNS, "marketplace", *FEED_ONLY_COLUMNS])


def run_dedup_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = load_catalog_records(spark, tables_dir).select("asin", "main_cat", "title").where(F.col("asin").isNotNull())
    return ops.keyed_dedup(records, ["asin"], ["main_cat", "title"])


def run_dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dedup_rows(load_review_records(spark, tables_dir).select(*REVIEW_RECORD_FIELDS))


def _per_customer(spark: SparkSession, tables_dir: str, *aggs) -> DataFrame:
    return run_canonical_reviews(spark, tables_dir).groupBy("customer_id").agg(*aggs)


def _per_product_day(spark: SparkSession, tables_dir: str, *aggs) -> DataFrame:
    return run_canonical_reviews(spark, tables_dir).groupBy("product_id", "review_date").agg(*aggs)


def run_star_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_customer(spark, tables_dir, *sums.star_histogram())


def run_customer_review_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_customer(spark, tables_dir, sums.customer_review_count())


def run_customer_verified_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_customer(spark, tables_dir, sums.customer_verified_count())


def run_customer_helpful_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_customer(spark, tables_dir, sums.customer_helpful_votes())


def run_daily_average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_product_day(spark, tables_dir, sums.daily_average_rating())


def run_daily_review_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_product_day(spark, tables_dir, sums.daily_review_count())


def run_partition_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sums.partition_by_key(run_canonical_reviews(spark, tables_dir), "customer_id")


def run_cast_verified(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir)
    return feed.select("review_id", F.col("verified_purchase").alias("raw"), fx.cast_verified(F.col("verified_purchase")).alias("verified_purchase"))


def run_cast_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = load_review_records(spark, tables_dir)
    return records.select("asin", "reviewerID", "overall", fx.cast_rating(F.col("overall")).alias("star_rating"))


def run_cast_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = load_review_records(spark, tables_dir)
    return records.select("asin", "reviewerID", "vote", fx.cast_votes(F.col("vote")).alias("helpful_votes"))


def run_epoch_seconds_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = load_review_records(spark, tables_dir)
    return records.select("asin", "reviewerID", "unixReviewTime", fx.epoch_seconds_to_text(F.col("unixReviewTime")).alias("review_day"))


def run_text_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = load_review_records(spark, tables_dir)
    text = fx.epoch_seconds_to_text(F.col("unixReviewTime"))
    return records.select("asin", "reviewerID", "unixReviewTime", fx.text_to_date(text).alias("review_date"))


def run_epoch_millis_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = load_review_records(spark, tables_dir)
    millis = F.col("unixReviewTime") * F.lit(1000)
    return records.select("asin", "reviewerID", "unixReviewTime", fx.epoch_millis_to_timestamp(millis).alias("reviewed_at"))


def run_format_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed(spark, tables_dir).select("review_id", "review_date", fx.format_date(F.col("review_date")).alias("review_day"))


def run_verified_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = run_canonical_reviews(spark, tables_dir)
    return reviews.select("customer_id", "product_id", "verified_purchase", fx.verified_mark(F.col("verified_purchase")).alias("mark"))


def run_strip_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = run_canonical_reviews(spark, tables_dir)
    body = F.col("review_body")
    return reviews.select(
        "customer_id",
        "product_id",
        fx.strip_line_breaks(body).alias("without_breaks"),
        fx.strip_quote_entities(fx.strip_line_breaks(body)).alias("display_body"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_CATALOG_LINES = """
SELECT source_file, j->>'$.asin' AS asin, j->>'$.main_cat' AS main_cat, j->>'$.title' AS title
FROM (SELECT source_file, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM catalog_lines)
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
"""

_REVIEW_LINES = """
SELECT source_file, received_at,
       j->>'$.asin' AS asin, (j->>'$.overall')::DOUBLE AS overall, j->>'$.reviewText' AS reviewText,
       j->>'$.reviewerID' AS reviewerID, j->>'$.summary' AS summary, (j->>'$.unixReviewTime')::BIGINT AS unixReviewTime,
       (j->>'$.verified')::BOOLEAN AS verified, j->>'$.vote' AS vote
FROM (SELECT source_file, received_at, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM review_lines)
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
  AND coalesce(json_type(j->'$.overall'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
  AND coalesce(json_type(j->'$.unixReviewTime'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND coalesce(json_type(j->'$.verified'), 'NULL') IN ('NULL', 'BOOLEAN')
"""

_VOTES = "CASE WHEN regexp_full_match(vote, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(vote) AS INTEGER) END"

_FILLED = f"""
SELECT reviewerID AS customer_id, asin AS product_id, overall AS star_rating,
       coalesce({_VOTES}, 0) AS helpful_votes, coalesce(verified, false) AS verified_purchase,
       coalesce(summary, 'No title') AS review_headline, reviewText AS review_body, unixReviewTime
FROM ({_REVIEW_LINES})
"""

_DAY_TEXT = "strftime(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER), '%Y-%m-%d')"

# Steps over the Parquet feed.
SCAN_PARQUET_FEED_SQL = "SELECT * FROM market_reviews"
FILTER_MARKETPLACE_SQL = "SELECT * FROM market_reviews WHERE marketplace = 'US'"
REQUIRE_COLUMNS_SQL = """SELECT * FROM market_reviews WHERE customer_id IS NOT NULL AND review_id IS NOT NULL
  AND product_id IS NOT NULL AND star_rating IS NOT NULL AND review_date IS NOT NULL"""
DROP_COLUMNS_SQL = "SELECT * EXCLUDE (product_parent, total_votes, vine, marketplace, year, review_id) FROM market_reviews"
DEDUP_BY_REVIEW_ID_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY customer_id NULLS LAST, product_id NULLS LAST, product_title NULLS LAST, product_category NULLS LAST,
             star_rating NULLS LAST, helpful_votes NULLS LAST, verified_purchase NULLS LAST,
             review_headline NULLS LAST, review_body NULLS LAST, review_date NULLS LAST, marketplace NULLS LAST,
             product_parent NULLS LAST, total_votes NULLS LAST, vine NULLS LAST, year NULLS LAST) AS rn
  FROM market_reviews WHERE review_id IS NOT NULL)
WHERE rn = 1
"""
CAST_VERIFIED_SQL = """
SELECT review_id, verified_purchase AS raw,
       CASE WHEN lower(trim(verified_purchase)) IN ('t', 'true', 'y', 'yes', '1') THEN true
            WHEN lower(trim(verified_purchase)) IN ('f', 'false', 'n', 'no', '0') THEN false END AS verified_purchase
FROM market_reviews
"""
FORMAT_DATE_SQL = "SELECT review_id, review_date, strftime(review_date, '%Y-%m-%d') AS review_day FROM market_reviews"

# Steps over the catalog.
SCAN_JSON_CATALOG_SQL = _CATALOG_LINES
SELECT_COLUMNS_SQL = f"SELECT asin, main_cat, title FROM ({_CATALOG_LINES})"
REQUIRE_COMPLETE_ROWS_SQL = f"SELECT asin, main_cat, title FROM ({_CATALOG_LINES}) WHERE asin IS NOT NULL AND main_cat IS NOT NULL AND title IS NOT NULL"
FILTER_CATALOG_RESIDUE_SQL = f"""SELECT asin, main_cat, title FROM ({_CATALOG_LINES})
WHERE NOT contains(asin, 'getTime()') AND NOT contains(main_cat, 'getTime()') AND NOT contains(title, 'getTime()')"""
DEDUP_CATALOG_SQL = f"""
SELECT asin, main_cat, title FROM (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY main_cat NULLS LAST, title NULLS LAST) AS rn
  FROM ({_CATALOG_LINES}) WHERE asin IS NOT NULL)
WHERE rn = 1
"""

# Steps over the JSON review feed.
SCAN_JSON_FEED_SQL = _REVIEW_LINES
RENAME_COLUMNS_SQL = f"""SELECT asin AS product_id, overall AS star_rating, reviewText AS review_body, reviewerID AS customer_id,
  summary AS review_headline, unixReviewTime, verified AS verified_purchase, vote AS helpful_votes FROM ({_REVIEW_LINES})"""
DEDUP_ROWS_SQL = f"SELECT DISTINCT asin, overall, reviewText, reviewerID, summary, unixReviewTime, verified, vote FROM ({_REVIEW_LINES})"
FILL_DEFAULTS_SQL = _FILLED
FILTER_REVIEW_RESIDUE_SQL = f"""SELECT * FROM ({_FILLED})
WHERE NOT contains(product_id, 'getTime()') AND NOT contains(review_body, 'getTime()')
  AND NOT contains(customer_id, 'getTime()') AND NOT contains(review_headline, 'getTime()')"""
CAST_RATING_SQL = f"""SELECT asin, reviewerID, overall,
  CASE WHEN NOT isnan(overall) AND abs(overall) < 2147483648 THEN trunc(overall)::INTEGER END AS star_rating FROM ({_REVIEW_LINES})"""
CAST_VOTES_SQL = f"SELECT asin, reviewerID, vote, {_VOTES} AS helpful_votes FROM ({_REVIEW_LINES})"
EPOCH_SECONDS_TO_TEXT_SQL = f"SELECT asin, reviewerID, unixReviewTime, {_DAY_TEXT} AS review_day FROM ({_REVIEW_LINES})"
TEXT_TO_DATE_SQL = f"SELECT asin, reviewerID, unixReviewTime, CAST({_DAY_TEXT} AS DATE) AS review_date FROM ({_REVIEW_LINES})"
EPOCH_MILLIS_TO_TIMESTAMP_SQL = f"SELECT asin, reviewerID, unixReviewTime, make_timestamp(unixReviewTime * 1000000) AS reviewed_at FROM ({_REVIEW_LINES})"

# Steps over the merged review table.
STAR_HISTOGRAM_SQL = f"""SELECT customer_id,
  count(*) FILTER (WHERE star_rating = 1) AS one_star, count(*) FILTER (WHERE star_rating = 2) AS two_star,
  count(*) FILTER (WHERE star_rating = 3) AS three_star, count(*) FILTER (WHERE star_rating = 4) AS four_star,
  count(*) FILTER (WHERE star_rating = 5) AS five_star
FROM ({CANONICAL_REVIEWS_SQL}) GROUP BY customer_id"""
CUSTOMER_REVIEW_COUNT_SQL = f"SELECT customer_id, count(star_rating) AS total_purchase FROM ({CANONICAL_REVIEWS_SQL}) GROUP BY customer_id"
CUSTOMER_VERIFIED_COUNT_SQL = f"SELECT customer_id, count(*) FILTER (WHERE verified_purchase) AS verified_purchase FROM ({CANONICAL_REVIEWS_SQL}) GROUP BY customer_id"
CUSTOMER_HELPFUL_VOTES_SQL = f"SELECT customer_id, coalesce(sum(helpful_votes), 0)::BIGINT AS helpful_votes FROM ({CANONICAL_REVIEWS_SQL}) GROUP BY customer_id"
DAILY_AVERAGE_RATING_SQL = f"SELECT product_id, review_date, avg(star_rating) AS avg_rating FROM ({CANONICAL_REVIEWS_SQL}) GROUP BY ALL"
DAILY_REVIEW_COUNT_SQL = f"SELECT product_id, review_date, count(star_rating) AS total_reviews FROM ({CANONICAL_REVIEWS_SQL}) GROUP BY ALL"
PARTITION_BY_KEY_SQL = CANONICAL_REVIEWS_SQL
VERIFIED_MARK_SQL = f"""SELECT customer_id, product_id, verified_purchase,
  CASE WHEN verified_purchase THEN '✔️' WHEN NOT verified_purchase THEN '' END AS mark FROM ({CANONICAL_REVIEWS_SQL})"""
STRIP_MARKUP_SQL = f"""SELECT customer_id, product_id, replace(review_body, '<br />', '') AS without_breaks,
  replace(replace(review_body, '<br />', ''), '&#34;', '') AS display_body FROM ({CANONICAL_REVIEWS_SQL})"""
