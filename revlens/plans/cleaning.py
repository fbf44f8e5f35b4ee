"""Cleaning plans: each feed into canonical review rows, then the merge.

The step order inside each plan is part of its meaning and is kept as
written: keyed deduplication runs before validation, so a winning row that
fails a rule takes its key with it; exact-repeat removal runs after the
ignored columns are dropped, so lines differing only in those merge.

Each ``run_*`` function reads the landed tables from a folder and returns the
plan's result; the ``*_SQL`` constants state the same results in DuckDB SQL
over the same tables; the tests compare each job with its statement.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.expressions import cast_rating, cast_verified, cast_votes, utc_date
from revlens.operators.cleaning import (
    MISSING_HEADLINE,
    filter_marketplace,
    filter_residue,
    join_catalog,
    keyed_dedup,
    rename_columns,
    require_columns,
    union_feeds,
)
from revlens.sources.feeds import read_table, scan_json_catalog, scan_json_feed
from revlens.sources.schemas import CANONICAL_COLUMNS, REVIEW_RECORD_FIELDS
from revlens.sources.staging import stage_table

# Parquet feed: columns that must be present, and columns the plan drops.
PARQUET_REQUIRED = ["customer_id", "review_id", "product_id", "star_rating", "review_date"]
PARQUET_DROPPED = ["product_parent", "total_votes", "vine", "marketplace", "year", "review_id"]

# JSON feed: canonical names of the review fields.
JSON_FEED_RENAMES = {
    "asin": "product_id",
    "overall": "star_rating",
    "reviewText": "review_body",
    "reviewerID": "customer_id",
    "summary": "review_headline",
    "verified": "verified_purchase",
    "vote": "helpful_votes",
}
JSON_FEED_REQUIRED = ["customer_id", "product_id", "star_rating", "unixReviewTime", "review_body"]
JSON_FEED_RESIDUE_CHECKED = ["product_id", "review_body", "customer_id", "review_headline"]

# Hashes of reviews with possible copies that are sent to every task; if there are more, all reviews are shuffled.
MOST_SHARED_HASHES = 4_000_000

# Catalog: canonical names of the three catalog fields used.
CATALOG_RENAMES = {"asin": "product_id", "main_cat": "product_category", "title": "product_title"}


def clean_parquet_feed(raw: DataFrame) -> DataFrame:
    """Canonical rows from the Parquet review feed.

    One row per ``review_id`` (the first by the raw column values), then only
    the ``US`` marketplace, then rows with every required value.  The verified
    flag is parsed from text (unrecognised gives false) and missing helpful
    votes become 0.  Rows without a ``review_id`` could never survive, so
    they are removed before the deduplication instead of forming a hot key.
    """
    with_id = raw.where(F.col("review_id").isNotNull())
    return valid_market_reviews(keyed_dedup(with_id, ["review_id"], order_by=[*CANONICAL_COLUMNS, "marketplace"]))


def valid_market_reviews(one_per_id: DataFrame) -> DataFrame:
    """Canonical rows from those of the Parquet review feed, given one row per ``review_id``."""
    valid = require_columns(filter_marketplace(one_per_id), PARQUET_REQUIRED)
    return valid.select(
        "customer_id",
        "product_id",
        "product_title",
        "product_category",
        "star_rating",
        F.coalesce(F.col("helpful_votes"), F.lit(0)).alias("helpful_votes"),
        F.coalesce(cast_verified(F.col("verified_purchase")), F.lit(False)).alias("verified_purchase"),
        "review_headline",
        "review_body",
        "review_date",
    )


def clean_catalog(records: DataFrame) -> DataFrame:
    """One complete, residue-free catalog record per product id.

    Records sharing an ``asin`` are reduced to one (the first by category,
    then title) before validation; if that record has a null field or any
    field contains the script-residue marker, the product is lost.
    """
    picked = keyed_dedup(
        records.select("asin", "main_cat", "title").where(F.col("asin").isNotNull()),
        ["asin"],
        order_by=["main_cat", "title"],
    )
    renamed = rename_columns(picked, CATALOG_RENAMES).dropna(how="any")
    return filter_residue(renamed, ["product_id", "product_category", "product_title"]).select(
        "product_id", "product_category", "product_title"
    )


def clean_json_feed(records: DataFrame, catalog: DataFrame, strip_thousands: bool = False) -> DataFrame:
    """Canonical rows from the JSON review feed joined to the clean catalog.

    Exact repeats over the eight review fields are removed, records missing
    a required field (NaN counts) are dropped, the rating is truncated, the
    vote text is read as a plain integer (else 0), a missing headline becomes
    ``No title`` and a missing verified flag false, residue-polluted records
    are dropped, and the review day is the UTC day of the review time.

    Vote counts written with thousands separators (``1,234``) count as 0 by
    default, as the feed's consumers have always read them; with
    ``strip_thousands`` the separators are removed and the count kept.
    """
    return valid_json_reviews(records.select(*REVIEW_RECORD_FIELDS).distinct(), catalog, strip_thousands)


def valid_json_reviews(distinct_records: DataFrame, catalog: DataFrame, strip_thousands: bool = False) -> DataFrame:
    """Canonical rows from the distinct records of the JSON review feed."""
    renamed = require_columns(rename_columns(distinct_records, JSON_FEED_RENAMES), JSON_FEED_REQUIRED)
    typed = renamed.select(
        "customer_id",
        "product_id",
        cast_rating(F.col("star_rating")).alias("star_rating"),
        F.coalesce(cast_votes(F.col("helpful_votes"), strip_thousands), F.lit(0)).alias("helpful_votes"),
        F.coalesce(F.col("verified_purchase"), F.lit(False)).alias("verified_purchase"),
        F.coalesce(F.col("review_headline"), F.lit(MISSING_HEADLINE)).alias("review_headline"),
        "review_body",
        utc_date(F.col("unixReviewTime")).alias("review_date"),
    ).where(F.col("star_rating").isNotNull())
    clean = filter_residue(typed, JSON_FEED_RESIDUE_CHECKED)
    return join_catalog(clean, catalog).select(*CANONICAL_COLUMNS)


def canonical_reviews(parquet_clean: DataFrame, json_clean: DataFrame) -> DataFrame:
    """The merged review table: both clean feeds, rows distinct on all ten columns."""
    return union_feeds(parquet_clean.select(*CANONICAL_COLUMNS), json_clean.select(*CANONICAL_COLUMNS))


def merge_feeds(market: DataFrame, records: DataFrame, catalog: DataFrame) -> DataFrame:
    """The merged review table of both raw feeds, for jobs that need the reviews' texts.

    The rows are those of :func:`canonical_reviews`.  Few reviews have copies,
    so those that may have any are found first, by hashes of short columns: the
    ``review_id``, and the customer, product and day, which rows that become
    equal share.  Only these are shuffled with their texts to be compared; the
    others are cleaned where they are read.
    """
    market = market.where(F.col("review_id").isNotNull()).withColumns(
        {"_id": F.xxhash64("review_id"), "_visit": F.xxhash64("customer_id", "product_id", "review_date")}
    )
    records = records.select(*REVIEW_RECORD_FIELDS).withColumn("_visit", F.xxhash64("reviewerID", "asin", utc_date(F.col("unixReviewTime"))))
    visits = market.select("_visit").unionByName(records.select("_visit"))
    hashes = market.select(F.col("_id").alias("hash")).union(visits)
    shared = stage_table(hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), label="shared-hashes")
    if shared.count() > MOST_SHARED_HASHES:
        return canonical_reviews(clean_parquet_feed(market), clean_json_feed(records, catalog))

    def marked(rows: DataFrame, columns: list[str]) -> DataFrame:
        for c in columns:
            rows = rows.join(F.broadcast(shared.select(F.col("hash").alias(c), F.lit(True).alias(f"{c}_shared"))), c, "left")
        copied = F.lit(False)
        for c in columns:
            copied = copied | F.col(f"{c}_shared").isNotNull()
        return rows.withColumn("_copied", copied)

    market, records = marked(market, ["_id", "_visit"]), marked(records, ["_visit"])
    compared = canonical_reviews(clean_parquet_feed(market.where("_copied")), clean_json_feed(records.where("_copied"), catalog))
    single = valid_market_reviews(market.where("NOT _copied")).unionByName(valid_json_reviews(records.where("NOT _copied"), catalog))
    return single.unionByName(compared)


def catalog_conflicts(records: DataFrame) -> DataFrame:
    """Product ids whose catalog carries two or more differing records.

    ``records`` counts every parsed line of the product; ``variants`` counts
    distinct (main_cat, title) pairs, a null counting as a value.  Two
    aggregations (by product and pair, then by product) both combine rows
    map-side, so a product with very many lines is not a hot reducer.
    """
    pairs = (
        records.where(F.col("asin").isNotNull())
        .groupBy("asin", "main_cat", "title")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_product = pairs.groupBy("asin").agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("variants"))
    return per_product.where(F.col("variants") >= 2).select(
        F.col("asin").alias("product_id"), "records", "variants"
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables.


def load_catalog_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_json_catalog(read_table(spark, tables_dir, "catalog_lines"))


def load_review_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_json_feed(read_table(spark, tables_dir, "review_lines"))


def run_clean_parquet_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_parquet_feed(read_table(spark, tables_dir, "market_reviews"))


def run_clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_catalog(load_catalog_records(spark, tables_dir))


def run_clean_json_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_json_feed(load_review_records(spark, tables_dir), run_clean_catalog(spark, tables_dir))


def run_canonical_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical_reviews(run_clean_parquet_feed(spark, tables_dir), run_clean_json_feed(spark, tables_dir))


def run_merge_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of :func:`run_canonical_reviews`, for jobs that store or search texts."""
    return merge_feeds(read_table(spark, tables_dir, "market_reviews"), load_review_records(spark, tables_dir), run_clean_catalog(spark, tables_dir))


def run_catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_conflicts(load_catalog_records(spark, tables_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results over the landed tables, registered as views by name.

# Catalog lines that are JSON objects, with the three used fields as text.
CATALOG_RECORDS_SQL = """
SELECT j->>'$.asin' AS asin, j->>'$.main_cat' AS main_cat, j->>'$.title' AS title
FROM (SELECT CASE WHEN json_valid(value) THEN value::JSON END AS j FROM catalog_lines)
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
"""

# One record per catalog product id after the pick, validation and renames.
CLEAN_CATALOG_SQL = f"""
WITH rec AS ({CATALOG_RECORDS_SQL}),
picked AS (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY main_cat ASC NULLS LAST, title ASC NULLS LAST) AS rn
  FROM rec WHERE asin IS NOT NULL
)
SELECT asin AS product_id, main_cat AS product_category, title AS product_title
FROM picked
WHERE rn = 1 AND main_cat IS NOT NULL AND title IS NOT NULL
  AND NOT contains(asin, 'getTime()') AND NOT contains(main_cat, 'getTime()') AND NOT contains(title, 'getTime()')
"""

# Catalog products with more than one distinct (main_cat, title) pair.
CATALOG_CONFLICTS_SQL = f"""
WITH rec AS ({CATALOG_RECORDS_SQL})
SELECT asin AS product_id, count(*)::BIGINT AS records,
       count(DISTINCT struct_pack(m := main_cat, t := title))::BIGINT AS variants
FROM rec WHERE asin IS NOT NULL
GROUP BY asin HAVING count(DISTINCT struct_pack(m := main_cat, t := title)) >= 2
"""

# Review lines that are JSON objects whose typed fields have the declared types.
REVIEW_RECORDS_SQL = """
SELECT received_at,
       j->>'$.asin' AS asin,
       (j->>'$.overall')::DOUBLE AS overall,
       j->>'$.reviewText' AS reviewText,
       j->>'$.reviewerID' AS reviewerID,
       j->>'$.summary' AS summary,
       (j->>'$.unixReviewTime')::BIGINT AS unixReviewTime,
       (j->>'$.verified')::BOOLEAN AS verified,
       j->>'$.vote' AS vote
FROM (SELECT received_at, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM review_lines)
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
  AND coalesce(json_type(j->'$.overall'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
  AND coalesce(json_type(j->'$.unixReviewTime'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND coalesce(json_type(j->'$.verified'), 'NULL') IN ('NULL', 'BOOLEAN')
"""

# Canonical rows of the JSON feed, joined to the clean catalog.
CLEAN_JSON_FEED_SQL = f"""
WITH rec AS (
  SELECT DISTINCT asin, overall, reviewText, reviewerID, summary, unixReviewTime, verified, vote
  FROM ({REVIEW_RECORDS_SQL})
),
typed AS (
  SELECT reviewerID AS customer_id, asin AS product_id,
         trunc(overall)::INTEGER AS star_rating,
         coalesce(CASE WHEN regexp_full_match(vote, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(vote) AS INTEGER) END, 0) AS helpful_votes,
         coalesce(verified, false) AS verified_purchase,
         coalesce(summary, 'No title') AS review_headline,
         reviewText AS review_body,
         (DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS review_date
  FROM rec
  WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
    AND unixReviewTime IS NOT NULL AND reviewText IS NOT NULL
    AND abs(overall) < 2147483648
),
clean AS (
  SELECT * FROM typed
  WHERE NOT contains(product_id, 'getTime()') AND NOT contains(review_body, 'getTime()')
    AND NOT contains(customer_id, 'getTime()') AND NOT contains(review_headline, 'getTime()')
)
SELECT c.customer_id, c.product_id, k.product_title, k.product_category, c.star_rating, c.helpful_votes,
       c.verified_purchase, c.review_headline, c.review_body, c.review_date
FROM clean c JOIN ({CLEAN_CATALOG_SQL}) k ON c.product_id = k.product_id
"""

# Canonical rows of the Parquet feed.
CLEAN_PARQUET_FEED_SQL = """
WITH picked AS (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY customer_id NULLS LAST, product_id NULLS LAST, product_title NULLS LAST, product_category NULLS LAST,
             star_rating NULLS LAST, helpful_votes NULLS LAST, verified_purchase NULLS LAST,
             review_headline NULLS LAST, review_body NULLS LAST, review_date NULLS LAST, marketplace NULLS LAST) AS rn
  FROM market_reviews WHERE review_id IS NOT NULL
)
SELECT customer_id, product_id, product_title, product_category, star_rating,
       coalesce(helpful_votes, 0) AS helpful_votes,
       coalesce(CASE WHEN lower(trim(verified_purchase)) IN ('t', 'true', 'y', 'yes', '1') THEN true
                     WHEN lower(trim(verified_purchase)) IN ('f', 'false', 'n', 'no', '0') THEN false END, false)
         AS verified_purchase,
       review_headline, review_body, review_date
FROM picked
WHERE rn = 1 AND marketplace = 'US' AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND star_rating IS NOT NULL AND review_date IS NOT NULL
"""

# The merged canonical review table.
CANONICAL_REVIEWS_SQL = f"""
SELECT DISTINCT * FROM (
  ({CLEAN_PARQUET_FEED_SQL}) UNION ALL ({CLEAN_JSON_FEED_SQL})
)
"""
