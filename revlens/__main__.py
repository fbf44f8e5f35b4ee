"""Run one job over a folder of landed tables and write its result as Parquet.

    python -m revlens customer_summary /data/landed /data/out/customer_summary

with ``--mode overwrite`` to replace an earlier result.  The
session comes from the submitting environment; jobs that stage tables or run
streams need ``spark.checkpoint.dir`` on shared storage.
"""

import argparse
import sys

from pyspark.sql import SparkSession

from revlens.plans import cleaning, drilldown, moderation, pipeline, requests, search, summaries
from revlens.streaming import landing, verdicts

JOBS = {
    "clean_catalog": cleaning.run_clean_catalog,
    "catalog_conflicts": cleaning.run_catalog_conflicts,
    "clean_json_feed": cleaning.run_clean_json_feed,
    "clean_parquet_feed": cleaning.run_clean_parquet_feed,
    "canonical_reviews": cleaning.run_canonical_reviews,
    "customer_summary": summaries.run_customer_summary,
    "product_daily": summaries.run_product_daily,
    "split_search_input": requests.run_split_search_input,
    "search_reviews": search.run_search_reviews,
    "select_hit": drilldown.run_select_hit,
    "hits_with_customers": drilldown.run_hits_with_customers,
    "hits_with_history": drilldown.run_hits_with_history,
    "lookup_customer": drilldown.run_lookup_customer,
    "product_history": drilldown.run_product_history,
    "product_trend_range": drilldown.run_product_trend_range,
    "flag_verdicts": moderation.run_flag_verdicts,
    "stream_dedup_lines": landing.run_stream_dedup_lines,
    "stream_hourly_landing": landing.run_stream_hourly_landing,
    "stream_landing_lag": landing.run_stream_landing_lag,
    "stream_flag_verdicts": verdicts.run_stream_flag_verdicts,
    "check_constraints": pipeline.run_check_constraints,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revlens", description="Run a review-analytics job and write its result.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet landed tables")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"revlens-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables_dir).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
