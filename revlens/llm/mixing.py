"""Mixing the sources of a corpus to target weights by systematic sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.ordered import ordered_parts
from revlens.sources.staging import stage_table

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How many words each source gives to the mix.

    ``sizes`` has a row per source: ``source`` and ``source_size``.  Sources in
    code-point order, null last, take ``weights`` in turn and share the sum of
    all sizes by weight.  None gets over ``most`` times its own size; what that
    leaves over goes to the others by weight.  Adds ``target``.

    The level at which all shares fit is found in one pass: in order of how
    early a source is full, the full ones are those before the first whose
    limit lies above the level that it and the rest would share.  The windows
    run over one row per source, not over documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = sizes.withColumns({"weight": F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")), "limit": F.col("source_size") * most})
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(full_first.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    table = table.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
    level = F.max(F.when(F.col("limit") / F.col("weight") > F.col("level"), F.col("level"))).over(everything)
    return table.withColumn("target", F.least(F.col("limit").cast("double"), level * F.col("weight"))).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 1) -> DataFrame:
    """How often each document goes into a mix with the given source weights.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  Returns one row per row of ``docs``: ``doc_id``, ``size`` (words
    separated by ASCII white space; null text: 0), ``source_size``, ``target``
    (both of its source), ``copies`` (0 to ``most``) and ``taken`` (size times
    copies).  Rows without a source form a source of their own.  A source
    without words has target 0 and gives nothing.

    Each document of a source is expected target / source_size times.  These
    expectations are summed up in order of size, shifted by one random offset
    per source, and the document is taken once for each whole number that its
    own share crosses.  In order of size the taken words miss the target by
    less than about one document.  The same input and seed give the same mix.
    """
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = stage_table(sized, label="sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)

    parts = ordered_parts(sized.withColumn("tie", F.xxhash64("doc_id", F.lit(seed))), "source", "size", "tie", "doc_id")
    counts = parts.groupBy("source", "part").agg(F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1024)) + 0.5) / 1024
    starts = counts.withColumns({"earlier": F.coalesce(earlier, F.lit(0)), "offset": offset}).drop("rows")
    targets = targets.withColumnRenamed("source", "of")
    starts = starts.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(F.col("source").alias("of"), F.col("part").alias("at"), "earlier", "offset", "source_size", "target")

    place = F.row_number().over(Window.partitionBy("part", "source").orderBy("size", "tie", "doc_id")) + F.col("earlier")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = parts.join(starts, (F.col("part") == F.col("at")) & F.col("source").eqNullSafe(F.col("of"))).withColumns({"place": place, "share": share})
    crossed = F.floor(F.col("offset") + F.col("share") * F.col("place")) - F.floor(F.col("offset") + F.col("share") * (F.col("place") - 1))
    copies = F.least(crossed, F.lit(most)).cast("int")  # rounding may add a crossing where the share is the limit itself
    return placed.select("doc_id", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, numbered from 1 in ``copy``.

    Rows that share a ``doc_id`` all follow the one of them taken most often.
    """
    counts = mix_sources(docs, **options).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = docs.join(counts, F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
