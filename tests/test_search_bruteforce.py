"""Search index and scores against a plain-Python brute force.

Python's ``str.lower`` and the ``regex`` module's Unicode classes agree with
the JVM on the test texts, so postings can be compared exactly; scores are
compared after rounding to six places.
"""

import math
import uuid
from collections import Counter

import regex
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from revlens.operators import search
from revlens.operators.search import add_to_index, read_index, term_postings
from revlens.plans.search import load_documents, ranked_hits

TOKEN = regex.compile(r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*")
K1, B = 1.2, 0.75


def py_tokens(text):
    return [] if text is None else TOKEN.findall(text.lower())


def py_postings(docs, fields=(("title", "product_title"), ("body", "review_body"))):
    out = Counter()
    for d in docs:
        for field, column in fields:
            toks = py_tokens(d[column])
            for term, tf in Counter(toks).items():
                out[(field, term, d["doc_key"], tf, len(toks))] += 1
    return out


def py_scores(docs, title_query, body_query):
    def stats(column):
        lengths = {d["doc_key"]: len(py_tokens(d[column])) for d in docs}
        have = [k for k, n in lengths.items() if n > 0]
        avgdl = sum(lengths[k] for k in have) / len(have) if have else 0.0
        df = Counter(t for d in docs for t in set(py_tokens(d[column])))
        return lengths, len(have), avgdl, df

    def field_score(column, query):
        lengths, n, avgdl, df = stats(column)
        scores = {}
        for d in docs:
            counts = Counter(py_tokens(d[column]))
            s, hit = 0.0, False
            for q in py_tokens(query):
                tf = counts.get(q, 0)
                if tf:
                    hit = True
                    idf = math.log(1 + (n - df[q] + 0.5) / (df[q] + 0.5))
                    s += idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[d["doc_key"]] / avgdl))
            if hit:
                scores[d["doc_key"]] = s
        return scores

    title = field_score("product_title", title_query)
    body = field_score("review_body", body_query) if body_query is not None else {}
    return {k: round(v + body.get(k, 0.0), 6) for k, v in title.items()}


def test_postings_match_brute_force(spark, sf0001):
    docs = load_documents(spark, sf0001)
    rows = [r.asDict() for r in docs.select("doc_key", "product_title", "review_body").collect()]
    got = Counter(tuple(r) for r in term_postings(docs).collect())
    assert got == py_postings(rows)


WORDS = ["red", "blue", "widget", "gear", "bolt", "broke", "works", "great", "fast", "don't", "v2.0", "été", "x_y"]
titles = st.lists(st.lists(st.sampled_from(WORDS), max_size=5).map(" ".join), min_size=1, max_size=8)
bodies = st.lists(st.lists(st.sampled_from(WORDS), max_size=8).map(" ".join), min_size=1, max_size=40)
queries_strategy = st.lists(
    st.tuples(
        st.lists(st.sampled_from(WORDS + ["RED", "Widget"]), max_size=4).map(" ".join),
        st.one_of(st.none(), st.lists(st.sampled_from(WORDS), max_size=3).map(" ".join)),
        st.integers(1, 12),
    ),
    min_size=1,
    max_size=6,
)


@settings(max_examples=10, deadline=None, phases=[Phase.explicit, Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(titles=titles, bodies=bodies, asked=queries_strategy, stored=st.booleans())
def test_hits_match_brute_force(spark, scratch, titles, bodies, asked, stored):
    """Few titles with many reviews each, repeated searches, and other numbers of hits; also from an index stored in two parts."""
    # Random word salad documents, made up for the test.
    docs = [{"doc_key": f"k{i * 7 % 41:03d}", "product_title": titles[i * i % len(titles)], "review_body": b} for i, b in enumerate(bodies)]
    df = spark.createDataFrame([tuple(d.values()) for d in docs], "doc_key string, product_title string, review_body string")
    queries = spark.createDataFrame([(i, *q) for i, q in enumerate(asked + asked[:1])], "query_id long, title_query string, body_query string, depth long")
    index = None
    if stored:
        path = f"{scratch}/{uuid.uuid4().hex}"
        add_to_index(df.where("doc_key < 'k020'"), path, "first")
        add_to_index(df, path, "second")
        index = read_index(spark, path)
    want = {}
    for i, (title, body, depth) in enumerate(asked + asked[:1]):
        scores = py_scores(docs, title, body)
        best = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:depth]
        want |= {(i, rank): hit for rank, hit in enumerate(best, 1)}
    assert {(r.query_id, r["rank"]): (r.doc_key, r.score) for r in ranked_hits(df, queries, index).collect()} == want


def test_searching_in_parts_loses_no_hit(spark, monkeypatch):
    """Bounds from parts of the texts pass over hopeless ones only; many texts have equal scores."""
    monkeypatch.setattr(search, "SMALLEST_PART", 25)
    monkeypatch.setattr(search, "PART_STEP", 4)
    monkeypatch.setattr(search, "WORDS_SENT", 12)
    # Word salad documents, made up for the test.
    docs = [{"doc_key": f"k{i * 7 % 97:03d}", "product_title": " ".join(WORDS[i * j % 13] for j in range(1, 2 + i % 4)), "review_body": " ".join(WORDS[i * j % 11] for j in range(i % 9))} for i in range(97)]
    asked = [("red", None), ("blue widget", None), ("bolt red", "fast"), ("gear", "works great"), ("red red été", "x_y"), (" ".join(WORDS), None)]
    df = spark.createDataFrame([tuple(d.values()) for d in docs], "doc_key string, product_title string, review_body string")
    queries = spark.createDataFrame([(i, *q, 3) for i, q in enumerate(asked)], "query_id long, title_query string, body_query string, depth long")
    want = {}
    for i, (title, body) in enumerate(asked):
        best = sorted(py_scores(docs, title, body).items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        want |= {(i, rank): hit for rank, hit in enumerate(best, 1)}
    assert {(r.query_id, r["rank"]): (r.doc_key, r.score) for r in ranked_hits(df, queries).collect()} == want


def test_a_known_bound_leaves_one_word_to_look_for(spark):
    """A text with the common word alone can't be a hit once better texts are known, so it is not looked at."""
    word = "array<struct<most:double,term:string,weight:double>>"
    rules = spark.createDataFrame([(1, [(5.0, "rare", 6.0), (1.0, "common", 2.0)], None)], f"search long, in_title {word}, in_body {word}")
    bounds = spark.createDataFrame([(1, 4.0, "k")], "search long, least double, last string")
    assert [r.term for r in search._entries(rules, None).orderBy("term").collect()] == ["common", "rare"]
    assert [r.term for r in search._entries(rules, bounds).collect()] == ["rare"]
