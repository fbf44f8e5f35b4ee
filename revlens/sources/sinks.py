"""Sinks: relational tables over JDBC, search documents, and summary tables.

Writers never pick a save mode on the caller's behalf: the default fails if
the target exists, so a rerun does not silently append duplicates.
"""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column types that keep ids short enough for an indexed key column.
CUSTOMER_COLUMN_TYPES = "customer_id VARCHAR(50)"
PRODUCT_COLUMN_TYPES = "product_id VARCHAR(50)"


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "errorifexists",
    properties: Mapping[str, str] | None = None,
    column_types: str | None = None,
    partitions: int | None = None,
) -> None:
    """Write ``df`` to a relational table.

    ``properties`` carries user, password and driver, taken from the
    caller's configuration, never from code.  ``column_types`` sets DDL
    types of created columns (``VARCHAR(50)`` keys, for instance);
    ``partitions`` bounds the number of concurrent connections.
    """
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    where: str | None = None,
) -> DataFrame:
    """Read a relational table; a ``where`` filter is pushed to the database."""
    df = spark.read.jdbc(url, table, properties=dict(properties or {}))
    return df.where(where) if where else df


def write_documents(
    df: DataFrame,
    path: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Publish search documents through any DataFrame writer format.

    Parquet by default; a search-service connector on the classpath can be
    named with ``fmt`` and configured through ``options``.
    """
    writer = df.write.format(fmt).options(**dict(options or {})).mode(mode)
    if path:
        writer.save(path)
    else:
        writer.save()


def write_keyed_table(
    df: DataFrame,
    path: str,
    key: str,
    buckets: int,
    table: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Store ``df`` bucketed and sorted by ``key`` for lookups by key.

    Rows of one key land in one bucket file, sorted, so joins on ``key``
    with an equally bucketed table need no shuffle and a key filter reads
    one bucket.  Registered as ``table`` (default: a name derived from the
    whole path, so distinct paths never collide) in the session catalog,
    backed by files at ``path``.
    """
    leaf = path.rstrip("/").split("/")[-1].replace("-", "_")
    name = table or f"revlens_{leaf}_{hashlib.md5(path.encode()).hexdigest()[:12]}"
    dealt = df.repartition(buckets, key)  # one task, hence one file, per bucket
    dealt.write.mode(mode).option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return df.sparkSession.table(name)


def rows_of_keys(stored: DataFrame, key: str, wanted: DataFrame, buckets: int) -> DataFrame:
    """The rows of a table written by :func:`write_keyed_table` whose ``key`` is in ``wanted``.

    Keys named in the filter let the scan skip all buckets without them.  More
    keys than buckets would leave hardly any to skip, so they are only joined.
    """
    keys = wanted.select(key).where(F.col(key).isNotNull()).distinct()
    named = [r[0] for r in keys.limit(buckets + 1).collect()]
    found = stored.where(F.col(key).isin(named)) if len(named) <= buckets else stored
    return found.join(keys, key, "left_semi")


def conform_to_schema(df: DataFrame, schema: T.StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Select ``df`` as ``schema``: declared order and types, absent columns filled.

    A column missing from ``df`` takes its value from ``defaults`` (numeric
    columns default to 0, others to null), as a stored table's column
    defaults would; present columns are cast to the declared type.
    """
    defaults = dict(defaults or {})
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            fallback = defaults.get(f.name, 0 if isinstance(f.dataType, T.NumericType) else None)
            cols.append(F.lit(fallback).cast(f.dataType).alias(f.name))
    return df.select(*cols)
