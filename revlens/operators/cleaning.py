"""Row filters, projections, defaults, deduplication and the feed merge.

These are the building blocks of the cleaning plans.  Each is a thin,
declarative DataFrame step so Catalyst can fuse neighbouring projections and
push filters toward the scan; the plans fix their order, because the order
changes results (a keyed dedup before a filter is not the same as after).
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.expressions import contains_marker

# Text that marks a value polluted by scraped page script.
SCRIPT_RESIDUE = "getTime()"

# The only marketplace the Parquet feed keeps.
KEPT_MARKETPLACE = "US"

# Headline given to JSON-feed reviews that have none.
MISSING_HEADLINE = "No title"


def filter_marketplace(df: DataFrame, value: str = KEPT_MARKETPLACE, column: str = "marketplace") -> DataFrame:
    """Keep rows whose marketplace equals ``value`` exactly; null is dropped."""
    return df.where(F.col(column) == F.lit(value))


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null (or, for floating columns, NaN) in any of ``columns``."""
    return df.dropna(how="any", subset=list(columns))


def require_complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column."""
    return df.dropna(how="any")


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop ``columns``; names that are absent are ignored."""
    return df.drop(*columns)


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Narrow ``df`` to ``columns`` in the given order."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``{old: new}``."""
    return df.withColumnsRenamed(dict(mapping))


def residue_free(columns: Iterable[str], marker: str = SCRIPT_RESIDUE) -> Column:
    """True where none of ``columns`` contains ``marker``; null in any gives null."""
    cond = None
    for c in columns:
        term = ~contains_marker(F.col(c), marker)
        cond = term if cond is None else cond & term
    return cond


def filter_residue(df: DataFrame, columns: Iterable[str], marker: str = SCRIPT_RESIDUE) -> DataFrame:
    """Drop rows where any of ``columns`` contains ``marker`` (case-sensitive).

    A null value fails the test too, so fill defaults before filtering.
    """
    return df.where(residue_free(columns, marker))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the named columns by the given literals, keeping order."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


def keyed_dedup(df: DataFrame, keys: Iterable[str], order_by: Iterable[str]) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` (ascending, nulls last).

    The choice among rows sharing a key is arbitrary in meaning but fixed
    here so reruns agree.  ``row_number() == 1`` plans a partial
    ``WindowGroupLimit`` before the shuffle, so a key with very many copies
    is cut down to one row per map task before it moves.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows (partial aggregation combines them map-side)."""
    return df.distinct()


def join_catalog(reviews: DataFrame, catalog: DataFrame, key: str = "product_id") -> DataFrame:
    """Attach catalog columns to reviews by an inner equi-join on ``key``.

    No strategy is forced: adaptive execution broadcasts the catalog when its
    measured size is under the broadcast threshold and otherwise keeps a
    sort-merge join, splitting skewed product partitions.
    """
    return reviews.join(catalog, key, "inner")


def union_feeds(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union two cleaned feeds by column name and drop rows equal on all columns."""
    return a.unionByName(b).distinct()
