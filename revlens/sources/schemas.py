"""Declared schemas for the raw feeds and the tables this library produces.

Declaring schemas avoids an inference pass over the JSON inputs and pins the
types the cleaning rules rely on.
"""

from pyspark.sql import types as T

# Fields of one review object in the JSON-lines review feed.  ``image``,
# ``style``, ``reviewTime`` and ``reviewerName`` are deliberately not declared:
# the cleaning rules ignore them, so they never take part in deduplication.
REVIEW_RECORD = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("vote", T.StringType()),
    ]
)

# The identity of a review record in the JSON feed: every declared field.
REVIEW_RECORD_FIELDS = [f.name for f in REVIEW_RECORD.fields]

# Fields of one product object in the JSON-lines catalog that the job uses.
CATALOG_RECORD = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("main_cat", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

# The landed form of both JSON feeds: one text line per row.
LANDED_REVIEW_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

LANDED_CATALOG_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# The Parquet review feed.
PARQUET_FEED = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("marketplace", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_parent", T.StringType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("helpful_votes", T.IntegerType()),
        T.StructField("total_votes", T.IntegerType()),
        T.StructField("vine", T.StringType()),
        T.StructField("verified_purchase", T.StringType()),
        T.StructField("review_headline", T.StringType()),
        T.StructField("review_body", T.StringType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
    ]
)

# Moderation verdicts on reviews of the Parquet feed.
REVIEW_FLAGS = T.StructType(
    [
        T.StructField("flag_id", T.LongType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("is_fake", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("flagged_at", T.TimestampType()),
    ]
)

# The canonical review table both feeds are cleaned into, in column order.
CANONICAL_REVIEW = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("helpful_votes", T.IntegerType()),
        T.StructField("verified_purchase", T.BooleanType()),
        T.StructField("review_headline", T.StringType()),
        T.StructField("review_body", T.StringType()),
        T.StructField("review_date", T.DateType()),
    ]
)
CANONICAL_COLUMNS = [f.name for f in CANONICAL_REVIEW.fields]

# Per-customer rating profile, as stored for lookup.
CUSTOMER_SUMMARY = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("one_star", T.IntegerType()),
        T.StructField("two_star", T.IntegerType()),
        T.StructField("three_star", T.IntegerType()),
        T.StructField("four_star", T.IntegerType()),
        T.StructField("five_star", T.IntegerType()),
        T.StructField("total_purchase", T.IntegerType()),
        T.StructField("verified_purchase", T.IntegerType()),
        T.StructField("helpful_votes", T.IntegerType()),
    ]
)

# Per-product, per-day rating history, as stored for lookup.
PRODUCT_DAILY = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("total_reviews", T.IntegerType()),
    ]
)

# Columns a review search document carries (besides its ``doc_key``).
SEARCH_DOCUMENT_COLUMNS = [
    "customer_id",
    "product_id",
    "product_title",
    "star_rating",
    "verified_purchase",
    "review_body",
    "review_date",
]
