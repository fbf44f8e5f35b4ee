"""Cleaning rules on small hand-built rows, one changed value at a time.

All review rows, ids and texts below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from revlens.plans import cleaning
from revlens.plans.cleaning import canonical_reviews, catalog_conflicts, clean_catalog, clean_json_feed, clean_parquet_feed, merge_feeds
from revlens.sources.feeds import scan_json_catalog, scan_json_feed
from revlens.sources.schemas import LANDED_CATALOG_LINES, LANDED_REVIEW_LINES, PARQUET_FEED

DAY = dt.date(2016, 5, 4)
T0 = dt.datetime(2019, 1, 1, 12, 0, 0)


def feed_row(**changes):
    base = dict(
        review_id="R1", marketplace="US", customer_id="C1", product_id="P1", product_parent="x",
        product_title="Red Widget", product_category="Tools", star_rating=4, helpful_votes=2, total_votes=3,
        vine="N", verified_purchase="Y", review_headline="Fine", review_body="works", review_date=DAY, year=2016,
    )
    base.update(changes)
    return tuple(base[f.name] for f in PARQUET_FEED.fields)


def parquet_feed(spark, *rows):
    return spark.createDataFrame(list(rows), PARQUET_FEED)


def review_line(**fields):
    record = dict(asin="P1", overall=4.0, reviewText="works", reviewerID="C1", summary="Fine",
                  unixReviewTime=1462320000, verified=True, vote="2", reviewerName="a")
    record.update(fields)
    record = {k: v for k, v in record.items() if v is not ...}
    return json.dumps(record)


def landed_reviews(spark, *values):
    return spark.createDataFrame([("f", T0, v) for v in values], LANDED_REVIEW_LINES)


def landed_catalog(spark, *values):
    return spark.createDataFrame([("f", v) for v in values], LANDED_CATALOG_LINES)


def catalog_line(asin="P1", main_cat="Tools", title="Red Widget", **extra):
    return json.dumps({"asin": asin, "main_cat": main_cat, "title": title, **extra})


def json_clean(spark, review_values, catalog_values=None):
    catalog = clean_catalog(scan_json_catalog(landed_catalog(spark, *(catalog_values or [catalog_line()]))))
    return clean_json_feed(scan_json_feed(landed_reviews(spark, *review_values)), catalog)


def test_parquet_feed_marketplace_must_be_exactly_us(spark):
    rows = [feed_row(review_id=f"R{i}", marketplace=m) for i, m in enumerate(["US", "UK", "us", " US", None])]
    out = clean_parquet_feed(parquet_feed(spark, *rows)).collect()
    assert len(out) == 1


def test_parquet_feed_duplicate_id_whose_winner_is_dropped_loses_both(spark):
    # The first row by raw values is the UK one (customer C0 sorts first).
    rows = [feed_row(customer_id="C0", marketplace="UK"), feed_row(customer_id="C9", marketplace="US")]
    assert clean_parquet_feed(parquet_feed(spark, *rows)).count() == 0


def test_parquet_feed_verified_text_and_defaults(spark):
    flags = {"Y": True, "N": False, "?": False, None: False, " Y ": True, "": False, "true": True}
    rows = [feed_row(review_id=f"R{i}", customer_id=f"C{i}", verified_purchase=v) for i, v in enumerate(flags)]
    got = {r.customer_id: r.verified_purchase for r in clean_parquet_feed(parquet_feed(spark, *rows)).collect()}
    assert got == {f"C{i}": want for i, want in enumerate(flags.values())}
    votes = clean_parquet_feed(parquet_feed(spark, feed_row(helpful_votes=None))).first().helpful_votes
    assert votes == 0


def test_parquet_feed_keeps_null_body_and_residue(spark):
    rows = [feed_row(review_id="R1", review_body=None), feed_row(review_id="R2", review_body="x getTime() y")]
    assert clean_parquet_feed(parquet_feed(spark, *rows)).count() == 2


def test_parquet_feed_required_values(spark):
    rows = [feed_row(review_id=f"R{i}", **{c: None}) for i, c in enumerate(["customer_id", "product_id", "star_rating", "review_date"])]
    rows.append(feed_row(review_id=None))
    assert clean_parquet_feed(parquet_feed(spark, *rows)).count() == 0


def test_json_feed_body_null_dropped_empty_kept(spark):
    out = json_clean(spark, [review_line(reviewText=None, reviewerID="C1"), review_line(reviewText="", reviewerID="C2")]).collect()
    assert [r.customer_id for r in out] == ["C2"]


def test_json_feed_rating_truncated_and_nan_dropped(spark):
    lines = [
        review_line(reviewerID="C1", overall=4.7),
        '{"asin": "P1", "overall": NaN, "reviewText": "x", "reviewerID": "C2", "unixReviewTime": 1462320000}',
    ]
    out = json_clean(spark, lines).collect()
    assert [(r.customer_id, r.star_rating) for r in out] == [("C1", 4)]


def test_json_feed_votes_headline_and_verified_defaults(spark):
    lines = [
        review_line(reviewerID="C1", vote="12"),
        review_line(reviewerID="C2", vote="1,234"),
        review_line(reviewerID="C3", vote=..., summary=..., verified=...),
        review_line(reviewerID="C4", vote=" 7 "),
    ]
    got = {r.customer_id: (r.helpful_votes, r.review_headline, r.verified_purchase) for r in json_clean(spark, lines).collect()}
    assert got == {"C1": (12, "Fine", True), "C2": (0, "Fine", True), "C3": (0, "No title", False), "C4": (7, "Fine", True)}


def test_json_feed_residue_is_case_sensitive(spark):
    lines = [
        review_line(reviewerID="C1", reviewText="a getTime() b"),
        review_line(reviewerID="C2", reviewText="a gettime() b"),
        review_line(reviewerID="C3", reviewText="a getTime b"),
        review_line(reviewerID="C4", summary="getTime()"),
    ]
    assert sorted(r.customer_id for r in json_clean(spark, lines).collect()) == ["C2", "C3"]


def test_json_feed_lines_differing_in_ignored_fields_merge(spark):
    lines = [review_line(reviewerName="a"), review_line(reviewerName="b", image=["x"], reviewTime="05 4, 2016")]
    assert json_clean(spark, lines).count() == 1


def test_json_feed_review_day_is_utc_in_any_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["America/New_York", "Asia/Tokyo", "UTC"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            out = json_clean(spark, [review_line(unixReviewTime=1514764800)]).first()
            assert out.review_date == dt.date(2018, 1, 1), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_json_feed_malformed_lines_dropped(spark):
    lines = ['{"asin": null, oops}', "", '{"asin": "P1", "overall": 4.0', "[1, 2]", "null", review_line(reviewerID="C9")]
    assert [r.customer_id for r in json_clean(spark, lines).collect()] == ["C9"]


def test_json_feed_products_missing_or_invalid_in_catalog_are_dropped(spark):
    catalog = [catalog_line("P1"), catalog_line("P2", main_cat=None)]
    lines = [review_line(asin="P1"), review_line(asin="P2"), review_line(asin="P3")]
    assert [r.product_id for r in json_clean(spark, lines, catalog).collect()] == ["P1"]


def test_catalog_pick_happens_before_validation(spark):
    # P1's records differ; the first by (category, title) carries script residue, so P1 is lost.
    catalog = [catalog_line("P1", title="A getTime()"), catalog_line("P1", title="B"), catalog_line("P2"), catalog_line("P2")]
    out = clean_catalog(scan_json_catalog(landed_catalog(spark, *catalog))).collect()
    assert [(r.product_id, r.product_title) for r in out] == [("P2", "Red Widget")]


def test_catalog_keeps_empty_titles_and_markup(spark):
    catalog = [catalog_line("P1", title=""), catalog_line("P2", main_cat='<img src="x">'), catalog_line("P3", title="a getTime()")]
    out = sorted(r.product_id for r in clean_catalog(scan_json_catalog(landed_catalog(spark, *catalog))).collect())
    assert out == ["P1", "P2"]


def test_catalog_conflicts_count_records_and_variants(spark):
    catalog = [
        catalog_line("P1"), catalog_line("P1"), catalog_line("P1", title="Red Widget v2"),
        catalog_line("P2"), catalog_line("P2"),
        catalog_line("P3", main_cat=None), catalog_line("P3"),
        catalog_line(None), catalog_line(None, title="x"), "not json",
    ]
    out = {r.product_id: (r.records, r.variants) for r in catalog_conflicts(scan_json_catalog(landed_catalog(spark, *catalog))).collect()}
    assert out == {"P1": (3, 2), "P3": (2, 2)}


def test_union_merges_rows_equal_on_all_columns(spark):
    a = clean_parquet_feed(parquet_feed(spark, feed_row(review_id="R1"), feed_row(review_id="R2")))
    b = clean_parquet_feed(parquet_feed(spark, feed_row(review_id="R3", review_headline="Other")))
    merged = canonical_reviews(a, b)
    assert merged.count() == 2
    assert canonical_reviews(b, a).exceptAll(merged).count() == 0
    assert canonical_reviews(merged, merged).count() == 2


@pytest.mark.parametrize("most_shared", [4_000_000, 0])
def test_merging_raw_feeds_finds_every_copy(spark, monkeypatch, most_shared):
    monkeypatch.setattr(cleaning, "MOST_SHARED_HASHES", most_shared)
    market = parquet_feed(
        spark,
        feed_row(),
        feed_row(review_id="R2"),  # a copy under another id
        feed_row(review_id="R3", customer_id="C2", marketplace="UK"),
        feed_row(review_id="R3", customer_id="C3"),  # loses its id to a row of another customer, which is dropped later
        feed_row(review_id="R4", customer_id="C4", verified_purchase="true"),
        feed_row(review_id=None, customer_id="C5"),
        feed_row(review_id="R6", customer_id="C6", review_body=None),
    )
    lines = [review_line(), review_line(reviewerName="b"), review_line(summary="Other"), review_line(reviewerID="C7"), review_line(reviewerID=...)]
    records = scan_json_feed(landed_reviews(spark, *lines))
    catalog = clean_catalog(scan_json_catalog(landed_catalog(spark, catalog_line())))
    merged = merge_feeds(market, records, catalog)
    plain = canonical_reviews(clean_parquet_feed(market), clean_json_feed(records, catalog))
    assert sorted((r.customer_id, r.review_headline) for r in merged.collect()) == [("C1", "Fine"), ("C1", "Other"), ("C4", "Fine"), ("C6", "Fine"), ("C7", "Fine")]
    assert merged.exceptAll(plain).count() == 0 and plain.exceptAll(merged).count() == 0


def test_merging_raw_feeds_shuffles_no_text_of_reviews_without_copies(spark):
    market = parquet_feed(spark, *[feed_row(review_id=f"R{i}", customer_id=f"C{i}") for i in range(50)])
    records = scan_json_feed(landed_reviews(spark, review_line(asin="P2")))
    catalog = clean_catalog(scan_json_catalog(landed_catalog(spark, catalog_line())))
    merged = merge_feeds(market, records, catalog).select("review_body", F.spark_partition_id().alias("part"))
    read_in = market.select(F.spark_partition_id().alias("part")).distinct().count()
    assert read_in > 1 and merged.where("review_body = 'works'").select("part").distinct().count() == read_in  # each stays where it was read


def test_results_do_not_depend_on_input_partitioning(spark, sf0001):
    from revlens.plans.cleaning import run_canonical_reviews

    base = run_canonical_reviews(spark, sf0001)
    one = base.repartition(1)
    many = base.repartition(13)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_json_feed_thousands_separators_optionally_kept(spark):
    lines = [review_line(reviewerID="C1", vote="1,234")]
    catalog = clean_catalog(scan_json_catalog(landed_catalog(spark, catalog_line())))
    records = scan_json_feed(landed_reviews(spark, *lines))
    assert clean_json_feed(records, catalog).first().helpful_votes == 0
    assert clean_json_feed(records, catalog, strip_thousands=True).first().helpful_votes == 1234
