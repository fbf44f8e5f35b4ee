"""Per-customer rating profiles and per-product daily rating histories.

Each summary is one ``groupBy().agg()`` over the canonical reviews, so
partial aggregation combines rows before the shuffle: a customer or product
holding a large share of reviews costs one partial row per map task, not a
hot reducer.  No ``repartition`` precedes the aggregate; it would move every
row before any combining.
"""

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.expressions import narrow_count
from revlens.sources.staging import stage_table

# Summary column for each star level counted in a customer's histogram.
STAR_COLUMNS = ["one_star", "two_star", "three_star", "four_star", "five_star"]


def star_histogram(rating: str = "star_rating") -> list[Column]:
    """Counts of ratings 1 to 5 as five columns (0 where absent)."""
    return [F.count_if(F.col(rating) == F.lit(k)).alias(name) for k, name in enumerate(STAR_COLUMNS, start=1)]


def customer_review_count(rating: str = "star_rating") -> Column:
    """Non-null ratings, including any outside 1 to 5."""
    return F.count(F.col(rating)).alias("total_purchase")


def customer_verified_count(flag: str = "verified_purchase") -> Column:
    """Reviews marked as verified purchases."""
    return F.count_if(F.col(flag)).alias("verified_purchase")


def customer_helpful_votes(votes: str = "helpful_votes") -> Column:
    """Helpful votes received over all of a customer's reviews."""
    return F.coalesce(F.sum(F.col(votes)), F.lit(0)).alias("helpful_votes")


def daily_average_rating(rating: str = "star_rating") -> Column:
    """Mean rating of one product-day's reviews alone."""
    return F.avg(F.col(rating)).alias("avg_rating")


def daily_review_count(rating: str = "star_rating") -> Column:
    """Ratings counted per product-day."""
    return F.count(F.col(rating)).alias("total_reviews")


def customer_summary(reviews: DataFrame) -> DataFrame:
    """One row per customer: star histogram, review count, verified count, votes.

    Counters are narrowed to 32-bit integers, the stored type.
    """
    aggs = [*star_histogram(), customer_review_count(), customer_verified_count(), customer_helpful_votes()]
    agg = reviews.groupBy("customer_id").agg(*aggs)
    return agg.select(
        "customer_id",
        *[narrow_count(F.col(c)).alias(c) for c in [*STAR_COLUMNS, "total_purchase", "verified_purchase", "helpful_votes"]],
    )


def product_daily(reviews: DataFrame) -> DataFrame:
    """One row per product and review day: mean rating and review count.

    Only days with reviews appear; there is no gap filling or rollup.
    """
    agg = reviews.groupBy("product_id", "review_date").agg(daily_average_rating(), daily_review_count())
    return agg.select(
        "product_id",
        "review_date",
        "avg_rating",
        narrow_count(F.col("total_reviews")).alias("total_reviews"),
    )


# Groups of small keys that are dealt out together, per partition.
KEY_GROUPS = 16


def partition_by_key(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Co-locate rows by ``key``, for writing files clustered by key and of similar size.

    A key with more rows than the mean partition is split by the other columns
    over as many partitions as that takes; every other key stays whole, in a
    group of keys that goes where there is room.  No partition then has over
    twice the mean rows, unless one group of small keys has more than that.
    What passes through the driver is bounded by the number of partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = F.pmod(F.xxhash64(key), F.lit(n * KEY_GROUPS)).cast("int")
    counts = stage_table(df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n")), label="key-counts")
    mean = max(1.0, (counts.agg(F.sum("n")).first()[0] or 0) / n)
    heavy = counts.where(F.col("n") > mean)
    groups = counts.where(F.col("n") <= mean).groupBy(F.pmod(F.xxhash64("key"), F.lit(n * KEY_GROUPS)).cast("int").alias("group")).agg(F.sum("n").alias("n"))
    parts = [(r.n / -(-r.n // mean), (r.key, None)) for r in heavy.collect() for _ in range(int(-(-r.n // mean)))]
    parts += [(r.n, (None, r.group)) for r in groups.collect()]
    loads, places = [(0.0, p) for p in range(n)], {}
    for size, name in sorted(parts, key=lambda part: -part[0]):
        load, place = heapq.heappop(loads)
        heapq.heappush(loads, (load + size, place))
        places.setdefault(name, []).append(place)
    heavy_places = spark.createDataFrame([(k, p) for (k, g), p in places.items() if g is None], T.StructType([T.StructField("_key", df.schema[key].dataType), T.StructField("_own", T.ArrayType(T.IntegerType()))]))
    group_places = spark.createDataFrame([(g, p[0]) for (_, g), p in places.items() if g is not None], "_group int, _place int")
    placed = df.join(F.broadcast(heavy_places), F.col(key).eqNullSafe(F.col("_key")), "left").join(F.broadcast(group_places), group == F.col("_group"), "left")
    own = F.get("_own", F.pmod(F.xxhash64(*df.columns), F.size("_own")).cast("int"))
    return placed.repartitionById(n, F.coalesce(own, F.col("_place"))).select(*df.columns)
