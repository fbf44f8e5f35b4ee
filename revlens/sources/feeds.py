"""Readers for the review feeds, the product catalog and the request tables.

Every reader takes a path; nothing here names a fixed location.  Parquet
reads stay lazy so Catalyst can prune columns and push filters into the scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revlens.sources import schemas
from revlens.sources.json_lines import parse_json_lines


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_parquet_feed(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet review feed as stored."""
    return spark.read.parquet(path)


def scan_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON lines kept as Parquet rows of (source_file, [received_at,] value)."""
    return spark.read.parquet(path)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON-lines files as rows of (source_file, value), one per line."""
    from pyspark.sql import functions as F

    return spark.read.text(path).select(F.input_file_name().alias("source_file"), F.col("value"))


def scan_json_catalog(catalog_lines: DataFrame) -> DataFrame:
    """Catalog records (asin, main_cat, title) from landed lines.

    Lines that are not JSON objects are dropped; ``source_file`` is kept.
    """
    return parse_json_lines(catalog_lines, schemas.CATALOG_RECORD, keep=("source_file",))


def scan_json_feed(review_lines: DataFrame, keep_landing: bool = True) -> DataFrame:
    """Review records of the JSON feed from landed lines.

    The eight declared review fields are parsed; ``image``, ``style``,
    ``reviewTime`` and ``reviewerName`` are ignored.  Lines that are not JSON
    objects are dropped.  With ``keep_landing`` the landing columns stay.
    """
    keep = tuple(c for c in ("source_file", "received_at") if keep_landing and c in review_lines.columns)
    return parse_json_lines(review_lines, schemas.REVIEW_RECORD, keep=keep)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read raw JSON-lines files with a declared schema, dropping malformed lines."""
    from pyspark.sql import functions as F

    marker = "_corrupt_line"
    with_marker = T.StructType(list(schema.fields) + [T.StructField(marker, T.StringType())])
    df = (
        spark.read.schema(with_marker)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", marker)
        .json(path)
    )
    return df.where(F.col(marker).isNull()).drop(marker)
