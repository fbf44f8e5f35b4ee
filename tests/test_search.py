"""Search on a four-review corpus with BM25 scores worked out by hand.

The corpus is made up for the tests.
"""

import pytest
from hypothesis import strategies as st

from revlens.operators.search import top_k_hits
from revlens.plans.search import search_reviews

CORPUS = [
    ("d1", "red widget", "works great"),
    ("d2", "red red gear", "broke fast"),
    ("d3", "blue widget", "broke"),
    ("d4", "blue bolt", "broke broke"),
]


@pytest.fixture()
def docs(spark):
    rows = [(k, "C" + k, "P" + k, t, 5, True, b, None) for k, t, b in CORPUS]
    return spark.createDataFrame(
        rows,
        "doc_key string, customer_id string, product_id string, product_title string, star_rating int, "
        "verified_purchase boolean, review_body string, review_date date",
    )


def test_top_k_limits_each_query_separately(spark):
    rows = [(1, f"k{i:02d}", float(i % 4)) for i in range(25)] + [(2, "z", 1.0)]
    scored = spark.createDataFrame(rows, "query_id long, doc_key string, score double")
    hits = top_k_hits(scored, 10).collect()
    assert sum(1 for h in hits if h.query_id == 1) == 10 and sum(1 for h in hits if h.query_id == 2) == 1
    best = sorted((h.rank, h.doc_key) for h in hits if h.query_id == 1)[:3]
    assert best == [(1, "k03"), (2, "k07"), (3, "k11")]


def test_display_rows_strip_markup_and_mark_verified(spark):
    rows = [("d1", "C1", "P1", "red widget", 5, True, 'a<br />b &#34;c&#34; <br>&amp;', None)]
    docs = spark.createDataFrame(
        rows,
        "doc_key string, customer_id string, product_id string, product_title string, star_rating int, "
        "verified_purchase boolean, review_body string, review_date date",
    )
    requests = spark.createDataFrame([(7, "red")], "query_id long, search_input string")
    out = search_reviews(docs, requests).first()
    assert (out.review_body, out.verified_purchase, out.rank) == ("ab c <br>&amp;", "✔️", 1)


input_text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab +é")), max_size=8))


def split_rule(text):
    if text is None or text == "":
        return ("Amazon", None)
    if "+" in text:
        pieces = text.split("+")
        return (pieces[0], pieces[1])
    return (text, None)
