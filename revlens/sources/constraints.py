"""Constraint checks for the stored summary tables.

Parquet files do not enforce keys, so the tables are checked before they are
written: keys must be present and unique, stored ids at most 50 characters,
and product measures present.  The report has one row per rule, zero
included, from one keyed aggregation per table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ID_LENGTH = 50


def _key_report(df: DataFrame, table: str, keys: list[str], id_col: str, required: list[str]) -> DataFrame:
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.length(F.col(id_col)) > F.lit(MAX_ID_LENGTH)).alias("long_ids"),
        *[F.count_if(F.col(c).isNull() | F.isnan(F.col(c)) if dict(df.dtypes)[c] == "double" else F.col(c).isNull()).alias(f"null_{c}") for c in required],
    )
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    totals = per_key.agg(
        F.count_if((F.col("n") > 1) & ~null_key).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(null_key, F.col("n"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum("long_ids"), F.lit(0)).alias("long_ids"),
        *[F.coalesce(F.sum(f"null_{c}"), F.lit(0)).alias(f"null_{c}") for c in required],
    )
    rules = ["duplicate_keys", "null_keys", "long_ids", *[f"null_{c}" for c in required]]
    stacked = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules]))
    return totals.select(F.lit(table).alias("table_name"), stacked.alias("r")).select("table_name", "r.rule", "r.violations")


def check_constraints(customer_summary: DataFrame, product_daily: DataFrame) -> DataFrame:
    """(table_name, rule, violations) for both summary tables."""
    customers = _key_report(customer_summary, "customer_summary", ["customer_id"], "customer_id", [])
    products = _key_report(
        product_daily, "product_daily", ["product_id", "review_date"], "product_id", ["avg_rating", "total_reviews"]
    )
    return customers.unionByName(products)
