"""Account groups among honest reviews.  All accounts and reviews are made up for the tests."""

import random

import pytest

from revlens.operators.bursts import busy_windows, coordinated_ratings

SCHEMA = "review_id string, customer_id string, product_id string, star_rating int, review_date string"


def honest(rng, products=40, reviews=1500):
    return [(f"C{rng.randrange(600)}", f"P{int(products * rng.random() ** 2)}", rng.choice([3, 4, 5, 5, 5]), rng.randrange(1000)) for _ in range(reviews)]


def table(spark, rows):
    named = [(f"R{i:05d}", c, p, s, d) for i, (c, p, s, d) in enumerate(rows)]
    made = spark.createDataFrame(named, SCHEMA.replace("review_date string", "day int"))
    return made.selectExpr("review_id", "customer_id", "product_id", "star_rating", "date_add(date'2015-01-01', day) AS review_date", "'x' AS group_id")


def test_groups_are_found_and_busy_days_are_not(spark):
    rng = random.Random(5)
    rows = honest(rng)
    rows += [(f"A{a}", f"P{p}", 5, 300 + rng.randrange(10)) for a in range(6) for p in range(30, 35)]  # a group of six
    rows += [(f"B{a}", f"Q{p}", 5, 700 + rng.randrange(12)) for a in range(4) for p in range(3)]  # the smallest group
    rows += [(f"D{a}", "P3", 5, 500) for a in range(80)]  # a busy day, all of different accounts
    rows += [("E", f"P{p}", 5, 302) for p in range(40)]  # an avid buyer
    rows += [(f"F{a}", f"S{p}", 5, 400 * p) for a in range(5) for p in range(3)]  # the same taste, but years apart
    rows += [(None, "P1", 5, 300), ("A1", None, 5, 300), ("A2", "P31", None, 300), ("A2", "P31", 5, None), *rows[1500:1503]]
    found = coordinated_ratings(table(spark, rows)).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.group_id, set()).add(r.customer_id)
    by_size = sorted(groups.values(), key=len)
    assert by_size[0] == {f"B{a}" for a in range(4)}
    assert by_size[1] >= {f"A{a}" for a in range(6)} and by_size[1] <= {f"A{a}" for a in range(6)} | {"E"}
    assert len(groups) == 2
    assert len({(r.customer_id, r.product_id) for r in found}) == len(found)


@pytest.mark.parametrize("limit", [0, 5])
def test_few_reviews_have_no_groups(spark, limit):
    assert coordinated_ratings(table(spark, honest(random.Random(1))).limit(limit)).count() == 0


def test_windows_follow_each_products_usual_rate(spark):
    """Ten ratings in two weeks are a burst for a quiet product, not for one that gets seven a week."""
    rows = [("quiet", 400 + i) for i in range(10)] + [("quiet", 0), ("quiet", 900)] + [("popular", i) for i in range(1000)] + [("popular", 400 + i) for i in range(2)]
    found = busy_windows(spark.createDataFrame(rows, "product_id string, day int")).collect()
    assert {(r.product_id, r.begin <= 400, r.end >= 409) for r in found} == {("quiet", True, True)}
