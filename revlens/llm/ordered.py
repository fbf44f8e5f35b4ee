"""Tables in one global order, cut into parts that can be worked on side by side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.sources.staging import stage_table


def ordered_parts(df: DataFrame, *order: str | Column) -> DataFrame:
    """Write ``df`` in ranges of ``order`` and number them in ``part``.

    All rows of part p come before those of part p + 1, so a running value
    over the whole table is a window within each part plus what the parts
    before it add up to.  The ranges are cut by row counts, so a value that
    many rows share is spread over several parts as long as ``order`` ends in
    something that tells those rows apart.
    """
    return stage_table(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), label="ordered")
