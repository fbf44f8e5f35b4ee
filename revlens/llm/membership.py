"""Finding the rows that a set of ids concerns without moving the others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26


def split_members(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have one of ``ids``, and those that surely have none.

    ``ids`` has one column, which ``rows`` has too.  Each id marks one of
    ``SLOTS`` bits, so the marks that go to every task take 8 MB however many
    ids there are; with very many, more other rows get into the first part.
    The second part need not be shuffled to a join.  Rows with a null id are
    in the second part.
    """
    name = ids.columns[0]
    slot = F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(SLOTS)) + 1  # the bitmap functions count from 1
    marks = ids.where(F.col(name).isNotNull()).select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("__bucket"))
    marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("__marks"))
    joined = rows.join(F.broadcast(marks), F.bitmap_bucket_number(slot) == F.col("__bucket"), "left")
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("__marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.col(name).isNotNull() & F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return joined.where(marked).select(*rows.columns), joined.where(~marked).select(*rows.columns)
