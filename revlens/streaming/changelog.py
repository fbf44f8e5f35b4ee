"""A keyed changelog sink for streaming aggregations in update mode.

A stateful aggregation keeps the running value of every key in the state
store and, per micro-batch, emits only the keys that changed.  This sink
appends those rows under ``batch_id=<n>``; a replayed batch overwrites its
own folder, so output is exactly once.  The current table is the latest row
of each key, read with :func:`read_latest`.  Nothing is rewritten per batch,
so the cost of a batch follows its changes, not the size of the table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def changelog_writer(path: str, summarize: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows, or what ``summarize`` makes of them, under its id."""
    base = path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        summarize(batch).write.mode("overwrite").parquet(f"{base}/{BATCH_COLUMN}={batch_id}")

    return write_batch


def start_changelog(
    updates: DataFrame,
    path: str,
    checkpoint: str,
    query_name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    summarize: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Start ``updates`` (a streaming aggregation) writing to the changelog.

    A stream of plain rows can be written as well; ``summarize`` then
    aggregates each batch by itself, and reading merges the batches.

    By default the query processes what has landed and stops
    (``availableNow``); with ``processing_time`` it keeps running.
    """
    spark = updates.sparkSession
    # An empty first entry fixes the schema, so a stream with no data still reads back.
    summarize(spark.createDataFrame([], updates.schema)).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}=-1")
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        changelog_writer(path, summarize)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest(
    spark: SparkSession,
    path: str,
    keys: list[str],
    schema: T.StructType,
    snapshot: str | None = None,
) -> DataFrame:
    """The current table: each key's row from the latest batch that changed it.

    With ``snapshot`` (written by :func:`compact_changelog`), only batches
    after the snapshot's last batch are read: the filter on ``batch_id``
    prunes older batch folders, so the read cost follows recent changes.
    ``row_number() == 1`` per key plans a partial group limit before the
    shuffle, so a key changed in many batches moves one row per map task.
    """
    with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.IntegerType())])
    rows = spark.read.schema(with_batch).parquet(path)
    if snapshot:
        base = spark.read.schema(with_batch).parquet(snapshot)
        last = base.agg(F.max(BATCH_COLUMN)).first()[0]
        if last is not None:
            rows = base.unionByName(rows.where(F.col(BATCH_COLUMN) > F.lit(last)))
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    latest = rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    return latest.select(*[f.name for f in schema.fields])


def compact_changelog(
    spark: SparkSession,
    path: str,
    keys: list[str],
    schema: T.StructType,
    snapshot: str,
    previous: str | None = None,
) -> None:
    """Write the current table to a new ``snapshot`` folder.

    Each row keeps the batch id it came from, so later reads take the
    snapshot plus only the batches after its newest one.  ``previous`` is an
    earlier snapshot to build on.  Nothing is deleted: old batch folders stay
    for audit and are skipped by partition pruning.
    """
    with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.IntegerType())])
    rows = spark.read.schema(with_batch).parquet(path)
    if previous:
        base = spark.read.schema(with_batch).parquet(previous)
        last = base.agg(F.max(BATCH_COLUMN)).first()[0]
        if last is not None:
            rows = base.unionByName(rows.where(F.col(BATCH_COLUMN) > F.lit(last)))
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    latest = rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")
    latest.write.mode("errorifexists").parquet(snapshot)


def run_to_completion(updates: DataFrame, path: str, checkpoint: str, keys: list[str]) -> DataFrame:
    """Process everything landed so far, then return the current table."""
    query = start_changelog(updates, path, checkpoint)
    query.awaitTermination()
    return read_latest(updates.sparkSession, path, keys, updates.schema)
