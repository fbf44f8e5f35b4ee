"""Allow and block rules for page addresses, matched by a sorted sweep.

A rule's host and path form a key whose extensions are exactly the addresses
it covers on that host, so a rule is an interval in the order of keys, and
intervals either nest or don't touch.  Addresses and interval borders are
sorted together; the rule on top of the stack at an address is the longest
that fits it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.ordered import ordered_parts
from revlens.sources.staging import stage_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _key(host: Column, path: Column) -> Column:
    """Host labels from the top domain down, then the path; binary, in code-point order."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("/"), path).cast("binary")


def rule_borders(rules: DataFrame) -> DataFrame:
    """Every place in the order of keys where the longest fitting rule changes.

    ``rules`` has ``host``, ``path`` and ``verdict``.  Rules nest only within
    one host.  Going through a host's borders in order, the depth of the stack
    is the number of open rules, and the slot at some depth holds the rule
    last opened there; that is what applies again when a deeper one closes.
    Returns ``key`` and ``state`` (the rule now on top, with empty ``rule`` for
    none).
    """
    rule = F.struct(F.concat("host", "path").alias("rule"), "verdict")
    opened = rules.select("host", _key(F.col("host"), F.col("path")).alias("key"), F.lit(1).alias("step"), rule.alias("opened"))
    closed = opened.select("host", F.concat("key", F.unhex(F.lit("FF"))).alias("key"), F.lit(-1).alias("step"), F.lit(None).cast(opened.schema["opened"].dataType).alias("opened"))
    borders = opened.union(closed).withColumn("depth", F.sum("step").over(Window.partitionBy("host").orderBy("key")))
    slot = F.last("opened", ignorenulls=True).over(Window.partitionBy("host", "depth").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    nothing = F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict"))
    return borders.select("key", F.when(F.col("depth") > 0, slot).otherwise(nothing).alias("state"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule that applies to each page's address.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.
    ``rules`` has ``host``, ``path`` and ``verdict``; a rule covers its host
    and all subdomains where the address's path starts with the rule's.  The
    longest fitting rule (host and path together) decides.  If a rule is listed twice, the verdict
    that sorts last holds.

    Returns one row per page: ``page_id``, ``host`` (lower-cased, after the
    first ``://``), ``path`` (without query and fragment), ``rule`` (null if
    none fits) and ``verdict`` (``default`` if none fits).  An address that is
    null or has no ``://`` has an empty host and path and fits no rule.
    """
    def part(n):
        return F.coalesce(F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", n), F.lit(""))

    judged = pages.select("page_id", F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict").where("host <> ''").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))

    labels = F.split("host", r"\.")
    ancestors = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    addresses = judged.where("host <> ''").select("host", "path").distinct()
    asked = addresses.select("host", "path", F.explode(ancestors).alias("over")).join(rules.select(F.col("host").alias("over")).distinct(), "over", "left_semi")
    borders = rule_borders(rules)
    state = borders.schema["state"].dataType
    rows = asked.select(_key(F.col("over"), F.col("path")).alias("key"), F.lit(1).alias("after"), F.lit(None).cast(state).alias("state"), "host", "path")
    rows = rows.unionByName(borders.withColumn("after", F.lit(0)), allowMissingColumns=True)
    parts = ordered_parts(rows, "key", "after", "host")

    carried = parts.groupBy("part").agg(F.max(F.when(F.col("state").isNotNull(), F.struct("key", "state"))).alias("last"))
    carried = carried.select("part", F.last("last.state", ignorenulls=True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    top = F.last("state", ignorenulls=True).over(Window.partitionBy("part").orderBy("key", "after").rowsBetween(Window.unboundedPreceding, 0))
    swept = parts.withColumn("top", top).where("after = 1").join(carried, "part").select("host", "path", F.coalesce("top", "carried").alias("top"))
    longest = swept.where("top.rule <> ''").groupBy("host", "path").agg(F.max(F.struct(F.length("top.rule"), "top")).alias("found"))
    longest = stage_table(longest.select("host", "path", "found.top.*"), label="judged-addresses")
    return judged.join(longest, ["host", "path"], "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
