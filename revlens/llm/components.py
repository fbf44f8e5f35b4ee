"""Connected components of a graph held as a DataFrame of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources.staging import stage_table


def _settled(edges: DataFrame) -> bool:
    """Whether every id hangs on one other id at most, on which none but such ids hang."""
    ends = edges.selectExpr("stack(2, u, 1, 0, v, 0, 1) AS (id, hangs, holds)")
    roles = ends.groupBy("id").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return roles.where("hangs > 1 OR hangs + holds > 1").agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has two id columns; order, repeats and self-links don't matter.
    Returns ``id`` and ``component`` for each id with a link to another one;
    null ids link nothing.

    Alternates the "large star" and "small star" steps: each id passes its
    smallest neighbour on to its larger, then to its smaller neighbours, until
    every id hangs on the smallest of its component.  Each step is one
    aggregate and one join, so an id with very many links is combined in
    parts and split by the skew-join rule.  Every round is written to the
    shared folder, which keeps the plan short and survives lost executors.
    """
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = stage_table(edges.where("u > v").distinct(), label="links")
    while not _settled(edges):
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = stage_table(small.select("e.u", F.col("e.m").alias("v")).where("u > v").distinct(), label="links")
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
