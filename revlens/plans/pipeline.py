"""The batch build: clean, merge, summarise, check and publish.

The merged review table is staged once and every output reads the staged
copy, so all outputs see the same rows and a failure after staging reruns
only what follows it.  Constraints are checked before anything is written.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.profiles import lookup_customers
from revlens.operators.search import build_index, write_segment
from revlens.operators.summaries import customer_summary, product_daily
from revlens.plans.cleaning import run_canonical_reviews, run_merge_feeds
from revlens.plans.search import review_documents
from revlens.sources.constraints import check_constraints
from revlens.sources.feeds import read_table
from revlens.sources.schemas import CUSTOMER_SUMMARY, PRODUCT_DAILY
from revlens.sources.sinks import conform_to_schema, rows_of_keys, write_documents, write_keyed_table
from revlens.sources.staging import TEXT_CODEC, run_folder, stage_table

def default_buckets(spark: SparkSession) -> int:
    """Buckets for stored summary tables: the session's shuffle-partition count,
    which a cluster sizes to its data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class ConstraintViolation(ValueError):
    pass


@dataclass(frozen=True)
class BuildOutputs:
    reviews: DataFrame
    customer_summary: DataFrame
    product_daily: DataFrame
    documents: DataFrame
    report: DataFrame


def build(
    canonical: DataFrame,
    output_dir: str,
    mode: str = "errorifexists",
    buckets: int | None = None,
    enforce: bool = True,
) -> BuildOutputs:
    """Stage ``canonical`` and publish summaries, documents and the index.

    Writes ``reviews/``, ``customer_summary/``, ``product_daily/``,
    ``documents/`` and ``index/`` under ``output_dir``, plus the unpublished
    summaries the constraints were checked on under ``_checked/``.  With
    ``enforce`` a constraint violation stops the build before the summaries
    are published.
    """
    base = output_dir.rstrip("/")
    buckets = buckets or default_buckets(canonical.sparkSession)
    reviews = stage_table(canonical, path=f"{base}/reviews", mode=mode, compression=TEXT_CODEC)
    # Summaries are aggregated once and staged: the check and the publish both
    # read the staged copies instead of re-aggregating every review.
    customers = stage_table(
        conform_to_schema(customer_summary(reviews), CUSTOMER_SUMMARY), path=f"{base}/_checked/customer_summary", mode=mode
    )
    daily = stage_table(conform_to_schema(product_daily(reviews), PRODUCT_DAILY), path=f"{base}/_checked/product_daily", mode=mode)
    report = check_constraints(customers, daily)
    if enforce:
        broken = report.where(F.col("violations") > 0).collect()
        if broken:
            raise ConstraintViolation("; ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in broken))
    stored_customers = write_keyed_table(customers, f"{base}/customer_summary", "customer_id", buckets, mode=mode)
    stored_daily = write_keyed_table(daily, f"{base}/product_daily", "product_id", buckets, mode=mode)
    docs = review_documents(reviews)
    write_documents(docs, f"{base}/documents", options={"compression": TEXT_CODEC}, mode=mode)
    stored_docs = reviews.sparkSession.read.parquet(f"{base}/documents")
    write_segment(build_index(stored_docs), f"{base}/index", "full", mode)
    return BuildOutputs(reviews, stored_customers, stored_daily, stored_docs, report)


def output_counts(outputs: BuildOutputs) -> DataFrame:
    """(output, rows) for each published table."""
    parts = [
        outputs.reviews.select(F.lit("reviews").alias("output")),
        outputs.customer_summary.select(F.lit("customer_summary").alias("output")),
        outputs.product_daily.select(F.lit("product_daily").alias("output")),
        outputs.documents.select(F.lit("documents").alias("output")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("output").agg(F.count(F.lit(1)).alias("rows"))


def run_batch_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build everything from the landed tables into a fresh staging folder."""
    outputs = build(run_merge_feeds(spark, tables_dir), run_folder(spark, "batch-build"))
    return output_counts(outputs)


def run_stage_clean_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged review table, staged to storage and read back."""
    return stage_table(run_merge_feeds(spark, tables_dir), label="clean-reviews")


def run_check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = stage_table(run_canonical_reviews(spark, tables_dir), label="clean-reviews")
    return check_constraints(customer_summary(reviews), product_daily(reviews))


def run_sink_summary_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both summaries stored bucketed by key; returns the stored customer table."""
    base = run_folder(spark, "summary-tables")
    reviews = stage_table(run_merge_feeds(spark, tables_dir), path=f"{base}/reviews")
    buckets = default_buckets(spark)
    daily = conform_to_schema(product_daily(reviews), PRODUCT_DAILY)
    write_keyed_table(daily, f"{base}/product_daily", "product_id", buckets)
    customers = conform_to_schema(customer_summary(reviews), CUSTOMER_SUMMARY)
    return write_keyed_table(customers, f"{base}/customer_summary", "customer_id", buckets)


def run_lookup_stored_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested customers' profiles, read from the stored summary instead of the reviews."""
    requests, stored = read_table(spark, tables_dir, "profile_requests"), run_sink_summary_tables(spark, tables_dir)
    return lookup_customers(rows_of_keys(stored, "customer_id", requests, default_buckets(spark)), requests)


def run_sink_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search documents published as Parquet and read back."""
    path = run_folder(spark, "search-documents")
    write_documents(review_documents(run_merge_feeds(spark, tables_dir)), path)
    return spark.read.parquet(path)
