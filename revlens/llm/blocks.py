"""Comparing all members of large groups, in blocks of bounded size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_to_cells(members: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Deal the members of each group out to cells in which every two of them meet once.

    A group is cut into blocks of about ``size`` members by the hash of
    ``member``; a cell (``lo``, ``hi``) holds two blocks, or one where both are
    the same.  So a task never holds more than a few cells' rows, however large
    a group is.  Groups of one are left out.  Adds ``block``, ``lo`` and ``hi``.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("blocks")).where("blocks > 1")
    sizes = sizes.select(group, F.ceil(F.col("blocks") / size).alias("blocks"))
    dealt = members.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(member), "blocks").cast("int"))
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
    return cells.withColumns({"lo": F.least("block", "other"), "hi": F.greatest("block", "other")}).drop("other", "blocks")


def gather_cells(cells: DataFrame, group: str) -> DataFrame:
    """Bring the rows of each cell together, in the order that ``sorted_groups`` needs."""
    return cells.repartition(group, "lo", "hi").sortWithinPartitions(group, "lo", "hi")


def pair_blocks(members: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """The cells of ``deal_to_cells``, gathered."""
    return gather_cells(deal_to_cells(members, group, member, size), group)


def sorted_groups(batches, keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal (never null) keys, across the borders of record batches."""
    kept, current = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        cuts = [0, *changes.tolist(), batch.num_rows]
        for first, last in zip(cuts[:-1], cuts[1:]):
            key = tuple(c[first] for c in columns)
            if kept and key != current:
                yield pa.Table.from_batches(kept)
                kept = []
            kept.append(batch.slice(first, last - first))
            current = key
    if kept:
        yield pa.Table.from_batches(kept)


def meeting(table: pa.Table) -> np.ndarray:
    """Which pairs (i < j) of a cell's rows are this cell's to compare."""
    n, block = table.num_rows, table.column("block").to_numpy()
    pairs = np.triu(np.ones((n, n), bool), 1)
    if table.column("lo")[0].as_py() != table.column("hi")[0].as_py():
        pairs = np.triu(block[:, None] != block[None, :], 1)
    return pairs


def spanning_links(ids: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
    """At most one row (a, b) per id that joins what ``linked`` (i < j) joins, however many pairs that has."""
    linked = linked | linked.T
    label = np.arange(len(ids))
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], len(ids)).min(axis=1, initial=len(ids)))
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    hung = np.flatnonzero(label != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[label[hung]]), pa.array(ids[hung])], ["a", "b"])
