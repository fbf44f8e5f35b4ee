"""Groups of accounts that give the same products five stars within days of each other.

Popular products have busy days, and avid buyers rate many things.  Neither is
suspicious by itself; what is rare among honest reviews is that the same
accounts meet in the busy weeks of several products.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.staging import stage_table

# Days in which a group rates its products.
WINDOW_DAYS = 14
# Accounts that a product's burst needs, and products that an account must have joined bursts of.
LEAST_ACCOUNTS = 4
LEAST_PRODUCTS = 3
# A burst lies so many standard deviations above what a product usually gets in a window.
DEVIATIONS = 4.0


def busy_windows(ratings: DataFrame, days: int = WINDOW_DAYS, least_accounts: int = LEAST_ACCOUNTS, deviations: float = DEVIATIONS) -> DataFrame:
    """(product_id, begin, end, accounts): stretches in which a product gets far more ratings than usual.

    Every day with ratings begins a window of ``days``.  A window is busy with
    ``least_accounts`` ratings or more, if they are also ``deviations`` standard
    deviations above the mean of all such windows between the product's first
    and last rating (as a Poisson count).  Busy windows that overlap are one.
    Ratings are counted by day first, so a product with very many of them is a
    short list of days.
    """
    by_day = Window.partitionBy("product_id").orderBy("day")
    every = Window.partitionBy("product_id")
    daily = ratings.groupBy("product_id", "day").agg(F.count("*").alias("n"))
    span = F.greatest(F.max("day").over(every) - F.min("day").over(every) + 1, F.lit(365))
    counted = daily.select("product_id", "day", F.sum("n").over(by_day.rangeBetween(0, days - 1)).alias("near"), (F.sum("n").over(every) * days / span).alias("usual"))
    busy = counted.where((F.col("near") >= least_accounts) & (F.col("near") >= F.col("usual") + deviations * F.sqrt("usual")))
    new = F.coalesce(F.col("day") - F.lag("day").over(by_day) > days, F.lit(True))
    numbered = busy.withColumn("new", new.cast("int")).withColumn("number", F.sum("new").over(by_day))
    return numbered.groupBy("product_id", "number").agg(F.min("day").alias("begin"), (F.max("day") + days - 1).alias("end")).drop("number")


def coordinated_ratings(
    reviews: DataFrame, days: int = WINDOW_DAYS, least_accounts: int = LEAST_ACCOUNTS, least_products: int = LEAST_PRODUCTS, deviations: float = DEVIATIONS
) -> DataFrame:
    """The five-star reviews of account groups, each with its ``group_id``.

    ``reviews`` needs ``review_id``, ``customer_id``, ``product_id``,
    ``star_rating`` and ``review_date``; rows with a null among them take no
    part, and an account counts once per product, by its first such review.

    An account stays while, within ``days`` of a review, it has joined bursts of
    ``least_products`` products; a burst stays while it has ``least_accounts``
    such accounts.  Both rules are repeated until nothing changes.  What is left
    falls apart into groups that share no burst and no account.  No account is
    ever joined with another one, so a busy product costs no more than its
    reviews.
    """
    rated = reviews.where("star_rating = 5").select("review_id", "customer_id", "product_id", F.unix_date("review_date").alias("day")).dropna()
    rated = rated.groupBy("customer_id", "product_id").agg(F.min(F.struct("day", "review_id")).alias("first")).select("customer_id", "product_id", "first.*")
    rated = stage_table(rated, label="five-star-ratings")
    windows = busy_windows(rated, days, least_accounts, deviations)
    left = stage_table(rated.join(windows, "product_id").where(F.col("day").between(F.col("begin"), F.col("end"))), label="burst-ratings")
    near = Window.partitionBy("customer_id").orderBy("day").rangeBetween(-days, days)
    together = Window.partitionBy("product_id", "begin")
    before, now = -1, left.count()
    while now != before:
        left = left.withColumn("products", F.count("*").over(near)).where(F.col("products") >= least_products)
        left = left.withColumn("accounts", F.count("*").over(together)).where(F.col("accounts") >= least_accounts)
        left = stage_table(left.drop("products", "accounts"), label="burst-ratings")
        before, now = now, left.count()
    return _groups(left)


def _groups(ratings: DataFrame) -> DataFrame:
    """Names each group by its smallest review: bursts and accounts pass the smallest name that they know on to each other."""
    by_account, by_burst = Window.partitionBy("customer_id"), Window.partitionBy("product_id", "begin")
    named = ratings.withColumn("group_id", F.col("review_id"))
    while True:
        wider = F.min("group_id").over(by_account)
        named = named.withColumn("before", F.col("group_id")).withColumn("group_id", wider).withColumn("group_id", F.min("group_id").over(by_burst))
        named = stage_table(named, label="burst-groups")
        if named.where("group_id != before").isEmpty():
            return named.select("group_id", "review_id", "customer_id", "product_id", F.date_from_unix_date("day").alias("review_date"))
        named = named.drop("before")
