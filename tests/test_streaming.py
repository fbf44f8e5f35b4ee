"""Streaming jobs: exact final results, and resuming after a stop.

Landed files are written into a fresh folder part by part; a query is run,
stopped, and restarted on the same checkpoint after more files land.
"""

import json
import os
from collections import Counter

from helpers import assert_same_rows, duck_rows, spark_rows
from pyspark.sql import functions as F

from revlens.operators.moderation import flag_verdicts
from revlens.plans.moderation import FLAG_VERDICTS_SQL
from revlens.sources.feeds import read_table
from revlens.sources.schemas import LANDED_REVIEW_LINES, REVIEW_FLAGS
from revlens.streaming import landing
from revlens.streaming.changelog import read_latest, start_changelog
from revlens.streaming.sources import read_landed_stream
from revlens.streaming.verdicts import verdict_updates

PARTS = 4


def _land(df, folder, part):
    df.where(F.abs(F.xxhash64(*df.columns)) % PARTS == part).coalesce(1).write.mode("append").parquet(folder)


def test_distinct_records_resume_after_stop(spark, sf001, scratch):
    lines = read_table(spark, sf001, "review_lines")
    landing_dir = os.path.join(scratch, "landing")
    changes = os.path.join(scratch, "changes")
    checkpoint = os.path.join(scratch, "checkpoint")

    for part in range(2):
        _land(lines, landing_dir, part)
    first = landing.start_distinct_records(read_landed_stream(spark, landing_dir, LANDED_REVIEW_LINES), changes, checkpoint)
    first.awaitTermination()
    first_rows = sum(p["numInputRows"] for p in first.recentProgress)

    for part in range(2, PARTS):
        _land(lines, landing_dir, part)
    second = landing.start_distinct_records(read_landed_stream(spark, landing_dir, LANDED_REVIEW_LINES, max_files_per_trigger=1), changes, checkpoint)
    second.awaitTermination()
    second_rows = sum(p["numInputRows"] for p in second.recentProgress)

    assert first_rows + second_rows == lines.count()
    assert_same_rows(landing.read_distinct_records(spark, changes), sf001, landing.STREAM_DEDUP_LINES_SQL)


def test_verdicts_out_of_time_order_match_batch(spark, odd, scratch):
    flags = read_table(spark, odd, "review_flags")
    landing_dir = os.path.join(scratch, "flags")
    for part in range(PARTS):
        _land(flags, landing_dir, part)
    stream = read_landed_stream(spark, landing_dir, REVIEW_FLAGS, max_files_per_trigger=1)
    changes = os.path.join(scratch, "changes")
    query = start_changelog(verdict_updates(stream), changes, os.path.join(scratch, "checkpoint"))
    query.awaitTermination()
    assert len(query.recentProgress) >= 2
    final = read_latest(spark, changes, ["review_id"], verdict_updates(stream).schema)
    assert spark_rows(final) == spark_rows(flag_verdicts(flags)) == duck_rows(odd, FLAG_VERDICTS_SQL)


def test_hourly_landing_counts_lines_in_their_own_hour(spark, sf001, scratch):
    lines = read_table(spark, sf001, "review_lines")
    landing_dir = os.path.join(scratch, "landing")
    for part in range(PARTS):
        _land(lines, landing_dir, part)
    updates = landing.hourly_landing_updates(read_landed_stream(spark, landing_dir, LANDED_REVIEW_LINES, max_files_per_trigger=1))
    changes = os.path.join(scratch, "changes")
    start_changelog(updates, changes, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert_same_rows(read_latest(spark, changes, landing.HOURLY_KEYS, updates.schema), sf001, landing.STREAM_HOURLY_LANDING_SQL)


def test_empty_stream_reads_back_empty(spark, scratch):
    landing_dir = os.path.join(scratch, "empty")
    os.makedirs(landing_dir)
    updates = landing.landing_lag_updates(read_landed_stream(spark, landing_dir, LANDED_REVIEW_LINES))
    changes = os.path.join(scratch, "changes")
    start_changelog(updates, changes, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert read_latest(spark, changes, landing.LAG_KEYS, updates.schema).count() == 0


def test_first_landings_pass_each_record_once(spark, sf001, scratch):
    lines = read_table(spark, sf001, "review_lines")
    landing_dir = os.path.join(scratch, "landing")
    for part in range(PARTS):
        _land(lines, landing_dir, part)
    firsts = landing.first_landings(read_landed_stream(spark, landing_dir, LANDED_REVIEW_LINES, max_files_per_trigger=1))
    out = os.path.join(scratch, "firsts")
    query = (
        firsts.writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", os.path.join(scratch, "checkpoint")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    passed = spark.read.parquet(out)
    identities = passed.select(*landing.RECORD_IDENTITY)
    assert identities.count() == identities.distinct().count() == len(duck_rows(sf001, landing.STREAM_DEDUP_LINES_SQL))


def test_compacted_changelog_reads_the_same_table(spark, sf001, scratch):
    from revlens.streaming.changelog import compact_changelog

    lines = read_table(spark, sf001, "review_lines")
    landing_dir = os.path.join(scratch, "landing")
    changes = os.path.join(scratch, "changes")
    checkpoint = os.path.join(scratch, "checkpoint")
    for part in range(2):
        _land(lines, landing_dir, part)
    updates = landing.hourly_landing_updates(read_landed_stream(spark, landing_dir, LANDED_REVIEW_LINES, max_files_per_trigger=1))
    start_changelog(updates, changes, checkpoint).awaitTermination()
    snapshot = os.path.join(scratch, "snapshot")
    compact_changelog(spark, changes, landing.HOURLY_KEYS, updates.schema, snapshot)
    for part in range(2, PARTS):
        _land(lines, landing_dir, part)
    start_changelog(updates, changes, checkpoint).awaitTermination()
    compacted = read_latest(spark, changes, landing.HOURLY_KEYS, updates.schema, snapshot=snapshot)
    assert spark_rows(compacted) == spark_rows(read_latest(spark, changes, landing.HOURLY_KEYS, updates.schema))
    assert_same_rows(compacted, sf001, landing.STREAM_HOURLY_LANDING_SQL)


def test_hourly_landing_with_lateness_bound_matches_when_files_land_in_time_order(spark, sf001, scratch):
    lines = read_table(spark, sf001, "review_lines")
    landing_dir = os.path.join(scratch, "landing")
    bounds = lines.selectExpr("min(received_at) AS lo", "max(received_at) AS hi").first()
    step = (bounds.hi - bounds.lo) / PARTS
    for part in range(PARTS):
        lo = bounds.lo + step * part
        chunk = lines.where(F.col("received_at") >= F.lit(lo))
        if part < PARTS - 1:
            chunk = chunk.where(F.col("received_at") < F.lit(lo + step))
        chunk.coalesce(1).write.mode("append").parquet(landing_dir)
    stream = read_landed_stream(spark, landing_dir, LANDED_REVIEW_LINES, max_files_per_trigger=1)
    updates = landing.hourly_landing_updates(stream, allowed_lateness="2 hours")
    changes = os.path.join(scratch, "changes")
    query = start_changelog(updates, changes, os.path.join(scratch, "checkpoint"))
    query.awaitTermination()
    assert len(query.recentProgress) >= PARTS
    assert_same_rows(read_latest(spark, changes, landing.HOURLY_KEYS, updates.schema), sf001, landing.STREAM_HOURLY_LANDING_SQL)


def test_streams_follow_folder_tables_and_resume(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/review_lines.parquet")
    half = F.pmod(F.xxhash64("value", "received_at"), F.lit(2))
    lines.where(half == 0).write.parquet(f"{scratch}/review_lines.parquet")
    first = landing.run_stream_landing_lag(spark, scratch, f"{scratch}/run").agg(F.sum("lines")).first()[0]
    lines.where(half == 1).write.mode("append").parquet(f"{scratch}/review_lines.parquet")
    again = landing.run_stream_landing_lag(spark, scratch, f"{scratch}/run")
    whole = landing.run_stream_landing_lag(spark, sf0001)
    assert 0 < first < lines.count()
    assert again.agg(F.sum("lines")).first()[0] == lines.count()
    assert spark_rows(again) == spark_rows(whole)


def test_landed_lines_give_the_expected_rows(spark, scratch):
    """Lines made up for the test: a repeat in other words, a late line, equal hours, NaN and fractional ratings, junk."""
    def line(at, **fields):
        return (f"2019-01-0{at}", json.dumps(fields))

    rows = [
        line("1 10:05:00", asin="A", overall=5, unixReviewTime=1546300800, reviewerName="x"),  # 2019-01-01 00:00
        line("1 10:59:59", asin="A", overall=5.0, unixReviewTime=1546300800, image=["y"]),
        line("1 11:00:00", asin="A", overall=float("nan")),
        line("1 10:30:00", asin="A", overall=3.5, unixReviewTime=1546336800),  # lands late, posted 10:00
        line("2 00:00:00", overall=1),
        ("2019-01-02 01:00:00", '{"asin": "A"'),
        ("2019-01-02 02:00:00", '{"asin": "A"} and more'),
    ]
    lines = spark.createDataFrame(rows, "at string, value string").selectExpr("'f' AS source_file", "CAST(at AS TIMESTAMP) AS received_at", "value")
    lines.write.parquet(f"{scratch}/review_lines.parquet")
    records = landing.run_stream_dedup_lines(spark, scratch).selectExpr("asin", "overall", "date_format(first_received_at, 'd HH:mm')", "copies")
    assert spark_rows(records) == Counter({("A", 5.0, "1 10:05", 2): 1, ("A", "NaN", "1 11:00", 1): 1, ("A", 3.5, "1 10:30", 1): 1, (None, 1.0, "2 00:00", 1): 1})
    hours = landing.run_stream_hourly_landing(spark, scratch).selectExpr("product_id", "hour(window_start)", "lines", "five_star_lines", "mean_overall")
    assert spark_rows(hours) == Counter({("A", 10, 3, 2, 4.5): 1, ("A", 11, 1, 0, None): 1})
    days = landing.run_stream_landing_lag(spark, scratch).selectExpr("day(landing_date)", "lines", "malformed", "timed", "round(mean_lag_hours, 3)", "round(max_lag_hours, 3)")
    assert spark_rows(days) == Counter({(1, 4, 0, 3, 7.194, 11.0): 1, (2, 3, 2, 0, None, None): 1})


def test_latest_verdict_wins_and_equal_times_go_to_the_larger_id(spark):
    """Verdicts made up for the test, in no order."""
    rows = [(3, "R1", 1, "b", "2019-02-01"), (9, "R1", 0, "a", "2019-01-01"), (5, "R1", 0, None, "2019-02-01"), (1, "R2", 1, "c", "2019-01-05")]
    flags = spark.createDataFrame(rows, "flag_id long, review_id string, is_fake int, reason string, at string").selectExpr("*", "CAST(at AS TIMESTAMP) AS flagged_at").drop("at")
    found = {r.review_id: (r.is_fake, r.reason, r.flag_id, r.checks) for r in flag_verdicts(flags).collect()}
    assert found == {"R1": (0, None, 5, 3), "R2": (1, "c", 1, 1)}
