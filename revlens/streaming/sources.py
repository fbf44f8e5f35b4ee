"""Streaming reads of landed tables.

Landing folders receive new Parquet files over time; the file source picks
up each new file once, and the query checkpoint records which files were
taken, so a restarted query resumes where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_landed_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder``.

    ``file_glob`` restricts the files taken (for a folder holding several
    tables); ``max_files_per_trigger`` bounds the work of one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_table_stream(
    spark: SparkSession, tables_dir: str, table: str, schema: T.StructType, max_files_per_trigger: int | None = 1000
) -> DataFrame:
    """A streaming DataFrame over the landed table ``<table>.parquet`` of ``tables_dir``.

    A table that is a folder is followed as new files land in it.  The file
    source doesn't take a single file, so for such a table the folder above
    is read with a filter on the file's name.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{table}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return read_landed_stream(spark, path.toString(), schema, max_files_per_trigger=max_files_per_trigger)
    return read_landed_stream(spark, tables_dir, schema, f"{table}.parquet", max_files_per_trigger)
