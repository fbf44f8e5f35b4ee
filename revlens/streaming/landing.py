"""Streaming views of the landed JSON review feed.

* distinct records: each review record once, with its first landing time and
  how many lines delivered it;
* hourly landing: per product and landing hour, lines, five-star lines and
  mean rating, to spot rating bursts as they land;
* landing lag: per landing day, line volume, malformed lines, and the delay
  between posting and landing.

The last two are stateful aggregations in update mode; distinct records are
counted batch by batch and merged when read, since review texts would fill the
state.  Without a lateness bound the aggregations are exact over the whole stream, with state growing with the
number of keys (use the RocksDB state store for large state); with
``allowed_lateness`` the landing-time windows are finalised and dropped from
state once the watermark passes them, and lines landing later than that are
ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revlens.functions.expressions import utc_date
from revlens.sources.json_lines import parse_json_lines
from revlens.sources.schemas import LANDED_REVIEW_LINES, REVIEW_RECORD
from revlens.sources.staging import run_folder
from revlens.streaming.changelog import run_to_completion, start_changelog
from revlens.streaming.sources import read_table_stream

# Identity of a delivered review record, in output order.
RECORD_IDENTITY = ["asin", "reviewerID", "overall", "reviewText", "summary", "unixReviewTime", "verified", "vote"]
HOURLY_KEYS = ["product_id", "window_start"]
LAG_KEYS = ["landing_date"]

_SECONDS_PER_HOUR = 3600.0


# Review times may be written with a fraction, as in 1462320000.0.
_TIMED_RECORD = T.StructType([T.StructField(f.name, T.DoubleType()) if f.name == "unixReviewTime" else f for f in REVIEW_RECORD])


def _records(lines: DataFrame) -> DataFrame:
    return parse_json_lines(lines, REVIEW_RECORD, keep=("received_at",))


def first_landings(lines: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Each distinct review record passed on once, when its first line lands.

    Without ``allowed_lateness`` every identity seen stays in state, so a
    record is never passed on twice however late a copy lands.  With it,
    identities are forgotten once the watermark passes their first landing
    plus the lateness, which bounds state for a long-running stream.  The
    state holds a checksum per record, not its text.
    """
    records = _records(lines).withColumn("record", F.sha2(F.to_json(F.struct(*RECORD_IDENTITY)), 256))
    if allowed_lateness:
        return records.withWatermark("received_at", allowed_lateness).dropDuplicatesWithinWatermark(["record"]).drop("record")
    return records.dropDuplicates(["record"]).drop("record")


def count_deliveries(records: DataFrame) -> DataFrame:
    """Per distinct record: earliest landing time and number of delivering lines."""
    return records.groupBy(*RECORD_IDENTITY).agg(F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("copies"))


def start_distinct_records(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Count each micro-batch's records by themselves, for :func:`read_distinct_records`; no state is kept."""
    return start_changelog(_records(lines), path, checkpoint, summarize=count_deliveries)


def read_distinct_records(spark: SparkSession, path: str) -> DataFrame:
    """Every distinct record landed so far, with its first landing time and number of lines over all batches."""
    batches = spark.read.parquet(path)
    return batches.groupBy(*RECORD_IDENTITY).agg(F.min("first_received_at").alias("first_received_at"), F.sum("copies").alias("copies"))


def hourly_landing_updates(lines: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Per product and whole UTC landing hour: lines, five-star lines, mean rating.

    Lines count if they are JSON objects with a product id, repeats included.
    The mean covers ratings that are present and not NaN.
    """
    records = _records(lines).where(F.col("asin").isNotNull())
    if allowed_lateness:
        records = records.withWatermark("received_at", allowed_lateness)
    rating = F.when(~F.isnan("overall"), F.col("overall"))
    agg = records.groupBy(F.col("asin").alias("product_id"), F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(rating >= F.lit(5.0)).alias("five_star_lines"),
        F.avg(rating).alias("mean_overall"),
    )
    return agg.select("product_id", F.col("w.start").alias("window_start"), "lines", "five_star_lines", "mean_overall")


def landing_lag_updates(lines: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Per UTC landing day: lines, malformed lines, timed lines and lag in hours.

    A line is malformed when it is not a JSON object; it is timed when its
    record carries a numeric review time.  The lag is landing
    time minus review time.
    """
    records = parse_json_lines(lines, _TIMED_RECORD, keep=("received_at",), keep_malformed=True)
    if allowed_lateness:
        records = records.withWatermark("received_at", allowed_lateness)
    lag = (F.unix_micros("received_at") / F.lit(1e6) - F.col("unixReviewTime")) / F.lit(_SECONDS_PER_HOUR)
    timed = F.col("is_record") & F.col("unixReviewTime").isNotNull()
    day = utc_date(F.floor(F.unix_micros("received_at") / F.lit(1_000_000)))
    return records.groupBy(day.alias("landing_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("is_record")).alias("malformed"),
        F.count_if(timed).alias("timed"),
        F.avg(F.when(timed, lag)).alias("mean_lag_hours"),
        F.max(F.when(timed, lag)).alias("max_lag_hours"),
    )


def _landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "review_lines", LANDED_REVIEW_LINES)


def run_stream_dedup_lines(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Distinct landed records.  A second call with the same ``run_dir`` reads only what landed since."""
    run = run_dir or run_folder(spark, "stream-dedup-lines")
    start_distinct_records(_landed_lines(spark, tables_dir), f"{run}/changes", f"{run}/checkpoint").awaitTermination()
    return read_distinct_records(spark, f"{run}/changes")


def run_stream_hourly_landing(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Lines and ratings per product and landing hour; ``run_dir`` as for distinct records."""
    run = run_dir or run_folder(spark, "stream-hourly-landing")
    updates = hourly_landing_updates(_landed_lines(spark, tables_dir))
    return run_to_completion(updates, f"{run}/changes", f"{run}/checkpoint", HOURLY_KEYS)


def run_stream_landing_lag(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Volume and delay per landing day; ``run_dir`` as for distinct records."""
    run = run_dir or run_folder(spark, "stream-landing-lag")
    updates = landing_lag_updates(_landed_lines(spark, tables_dir))
    return run_to_completion(updates, f"{run}/changes", f"{run}/checkpoint", LAG_KEYS)


# ---------------------------------------------------------------------------
# DuckDB statements of the final stream results (as batch queries).

_LINE_RECORDS_SQL = """
SELECT received_at, value, j,
       j IS NOT NULL AND json_type(j) = 'OBJECT' AS is_record
FROM (SELECT received_at, value, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM review_lines)
"""

# Distinct review records with first landing time and copies.
STREAM_DEDUP_LINES_SQL = """
WITH rec AS (
  SELECT received_at, j->>'$.asin' AS asin, (j->>'$.overall')::DOUBLE AS overall, j->>'$.reviewText' AS reviewText,
         j->>'$.reviewerID' AS reviewerID, j->>'$.summary' AS summary, (j->>'$.unixReviewTime')::BIGINT AS unixReviewTime,
         (j->>'$.verified')::BOOLEAN AS verified, j->>'$.vote' AS vote
  FROM (__LINES__) WHERE is_record
)
SELECT asin, reviewerID, overall, reviewText, summary, unixReviewTime, verified, vote,
       min(received_at) AS first_received_at, count(*)::BIGINT AS copies
FROM rec GROUP BY asin, reviewerID, overall, reviewText, summary, unixReviewTime, verified, vote
""".replace("__LINES__", _LINE_RECORDS_SQL)

# Lines, five-star lines and mean rating per product and landing hour.
STREAM_HOURLY_LANDING_SQL = """
WITH rec AS (
  SELECT received_at, j->>'$.asin' AS asin, (j->>'$.overall')::DOUBLE AS overall FROM (__LINES__) WHERE is_record
)
SELECT asin AS product_id, date_trunc('hour', received_at) AS window_start, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE overall >= 5 AND NOT isnan(overall))::BIGINT AS five_star_lines,
       avg(overall) FILTER (WHERE NOT isnan(overall)) AS mean_overall
FROM rec WHERE asin IS NOT NULL
GROUP BY 1, 2
""".replace("__LINES__", _LINE_RECORDS_SQL)

# Volume, malformed lines and posting-to-landing lag per landing day.
STREAM_LANDING_LAG_SQL = """
WITH l AS (
  SELECT received_at, is_record, CASE WHEN is_record THEN (j->>'$.unixReviewTime')::BIGINT END AS t FROM (__LINES__)
)
SELECT CAST(received_at AS DATE) AS landing_date, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE NOT is_record)::BIGINT AS malformed,
       count(*) FILTER (WHERE t IS NOT NULL)::BIGINT AS timed,
       avg((epoch_us(received_at) / 1e6 - t) / 3600.0) FILTER (WHERE t IS NOT NULL) AS mean_lag_hours,
       max((epoch_us(received_at) / 1e6 - t) / 3600.0) FILTER (WHERE t IS NOT NULL) AS max_lag_hours
FROM l GROUP BY 1
""".replace("__LINES__", _LINE_RECORDS_SQL)
