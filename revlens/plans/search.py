"""Search plans: review documents, the index, and ranked results per request.

A table of dashboard requests is answered in one job: each request's input
is split into a title query and an optional body query, documents whose
title matches are scored (body keywords only add to the score), the best
are kept, and only those winners fetch their text for display.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.expressions import format_date, strip_line_breaks, strip_quote_entities, verified_mark
from revlens.operators.results import PAGE_SIZE
from revlens.operators.search import (
    DEFAULT_TOP_K,
    SearchIndex,
    add_to_index,
    best_hits,
    build_index,
    document_key,
    prepare_searches,
    read_index,
    term_postings,
)
from revlens.plans.cleaning import CANONICAL_REVIEWS_SQL, run_merge_feeds
from revlens.plans.requests import SPLIT_SEARCH_INPUT_SQL, split_search_input
from revlens.sources.feeds import read_table
from revlens.sources.schemas import CANONICAL_COLUMNS, SEARCH_DOCUMENT_COLUMNS
from revlens.sources.staging import TEXT_CODEC, run_folder, stage_table

# Columns of a search result row, in display order after the ranking columns.
RESULT_COLUMNS = ["query_id", "rank", "score", "doc_key", *SEARCH_DOCUMENT_COLUMNS]


def review_documents(canonical: DataFrame) -> DataFrame:
    """Search documents: the seven displayed columns plus a ``doc_key``.

    The key is computed over all ten canonical columns before projecting, so
    reviews that differ only in a column the document drops stay distinct.
    """
    return canonical.select(document_key(CANONICAL_COLUMNS).alias("doc_key"), *SEARCH_DOCUMENT_COLUMNS)


def display_hits(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ranked hits to their documents and format them for display.

    The verified flag becomes a check mark, line-break tags and quote
    entities are deleted from the body, and the date is rendered as text.
    """
    return docs.join(hits, "doc_key").select(
        "query_id",
        "rank",
        "score",
        "doc_key",
        "customer_id",
        "product_id",
        "product_title",
        "star_rating",
        verified_mark(F.col("verified_purchase")).alias("verified_purchase"),
        strip_quote_entities(strip_line_breaks(F.col("review_body"))).alias("review_body"),
        format_date(F.col("review_date")).alias("review_date"),
    )


def ranked_hits(docs: DataFrame, queries: DataFrame, index: SearchIndex | None = None) -> DataFrame:
    """(query_id, rank, score, doc_key) for ``queries`` (query_id, title_query, body_query and, if they want more or
    less than ten hits, depth).  Without a stored ``index``, one is built."""
    if "depth" not in queries.columns:
        queries = queries.withColumn("depth", F.lit(DEFAULT_TOP_K))
    return best_hits(index or build_index(docs), prepare_searches(queries))


def search_reviews(docs: DataFrame, requests: DataFrame, index: SearchIndex | None = None, depths: DataFrame | None = None) -> DataFrame:
    """The best review hits for every distinct request, formatted for display.

    ``depths`` (query_id, depth) tells how many hits a request wants; others get ten.
    """
    queries = split_search_input(requests)
    if depths is not None:
        queries = queries.join(depths, "query_id", "left").withColumn("depth", F.coalesce("depth", F.lit(DEFAULT_TOP_K)))
    return display_hits(stage_table(ranked_hits(docs, queries, index), label="search-hits"), docs)


def asked_depths(picks: DataFrame) -> DataFrame:
    """(query_id, depth): as many hits as fill each search's result table up to the deepest page that a pick is on."""
    last_page = F.greatest(F.max("page"), F.lit(0)).cast("long")
    return picks.groupBy("query_id").agg(((last_page + 1) * PAGE_SIZE).alias("depth"))


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables.


def load_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_documents(run_merge_feeds(spark, tables_dir))


def staged_documents(spark: SparkSession, tables_dir: str, canonical: DataFrame | None = None) -> DataFrame:
    """Search documents computed once and read back from storage."""
    source = canonical if canonical is not None else run_merge_feeds(spark, tables_dir)
    return stage_table(review_documents(source), label="search-documents", compression=TEXT_CODEC)


def _queries(spark: SparkSession, tables_dir: str, which: Column | None = None) -> DataFrame:
    requests = read_table(spark, tables_dir, "search_requests")
    return split_search_input(requests if which is None else requests.where(which))


def run_review_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_documents(spark, tables_dir)


def run_term_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_postings(load_documents(spark, tables_dir))


def run_term_document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_term_postings(spark, tables_dir).groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))


def run_search_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every distinct request's title query."""
    queries = _queries(spark, tables_dir).withColumn("body_query", F.lit(None).cast("string"))
    return ranked_hits(staged_documents(spark, tables_dir), queries)


def run_search_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of the default search, for the requests that were null or empty."""
    blank = F.col("search_input").isNull() | (F.col("search_input") == "")
    return ranked_hits(staged_documents(spark, tables_dir), _queries(spark, tables_dir, blank))


def run_search_title_and_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of the requests that favour words in bodies."""
    return ranked_hits(staged_documents(spark, tables_dir), _queries(spark, tables_dir).where("body_query IS NOT NULL"))


def run_top_k_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every request."""
    return ranked_hits(staged_documents(spark, tables_dir), _queries(spark, tables_dir))


def run_search_stored_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every request, from a stored index to which the latest year's reviews were added later."""
    docs, path = staged_documents(spark, tables_dir), run_folder(spark, "search-index")
    latest = F.coalesce(F.year("review_date") == docs.agg(F.max(F.year("review_date"))).first()[0], F.lit(False))
    add_to_index(docs.where(~latest), path, "earlier")
    add_to_index(docs, path, "latest")
    return ranked_hits(docs, _queries(spark, tables_dir), read_index(spark, path))


def run_search_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = staged_documents(spark, tables_dir)
    return search_reviews(docs, read_table(spark, tables_dir, "search_requests"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.  RE2 and Java agree on this token pattern.

_TOKENS = "regexp_extract_all(lower({}), '[\\p{{L}}\\p{{M}}\\p{{N}}_]+(?:[''’.][\\p{{L}}\\p{{M}}\\p{{N}}_]+)*')"

# Search documents with their keys.
REVIEW_DOCUMENTS_SQL = f"""
SELECT md5(concat({', '.join(f"coalesce(md5(CAST({c} AS VARCHAR)), '-')" for c in CANONICAL_COLUMNS)})) AS doc_key,
       {', '.join(SEARCH_DOCUMENT_COLUMNS)}
FROM ({CANONICAL_REVIEWS_SQL})
"""

# Postings of both fields with term and document-length counts.
TERM_POSTINGS_SQL = f"""
WITH tok AS (
  SELECT doc_key, 'title' AS field, {_TOKENS.format('product_title')} AS t FROM ({REVIEW_DOCUMENTS_SQL})
  UNION ALL
  SELECT doc_key, 'body' AS field, {_TOKENS.format('review_body')} AS t FROM ({REVIEW_DOCUMENTS_SQL})
)
SELECT field, term, doc_key, count(*)::INTEGER AS tf, any_value(dl)::INTEGER AS dl
FROM (SELECT field, doc_key, len(t) AS dl, unnest(t) AS term FROM tok WHERE len(t) > 0)
GROUP BY field, term, doc_key
"""

# Documents containing each term, per field.
TERM_DOCUMENT_COUNTS_SQL = f"""
SELECT field, term, count(*)::BIGINT AS df FROM ({TERM_POSTINGS_SQL}) GROUP BY field, term
"""

_SCORES = f"""
post AS ({TERM_POSTINGS_SQL}),
fs AS (SELECT field, count(DISTINCT doc_key) AS n_docs, avg(dl) AS avgdl
       FROM (SELECT DISTINCT field, doc_key, dl FROM post) GROUP BY field),
ts AS (SELECT field, term, count(*) AS df FROM post GROUP BY field, term),
req AS (__REQUESTS__),
qt AS (
  SELECT query_id, 'title' AS field, term, count(*) AS qtf
  FROM (SELECT query_id, unnest({_TOKENS.format('title_query')}) AS term FROM req) GROUP BY ALL
  UNION ALL
  SELECT query_id, 'body' AS field, term, count(*) AS qtf
  FROM (SELECT query_id, unnest({_TOKENS.format('body_query')}) AS term FROM req WHERE body_query IS NOT NULL) GROUP BY ALL
),
contrib AS (
  SELECT q.query_id, q.field, p.doc_key,
         q.qtf * ln(1 + (fs.n_docs - ts.df + 0.5) / (ts.df + 0.5)) * p.tf * 2.2
           / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / fs.avgdl)) AS w
  FROM qt q JOIN post p USING (field, term) JOIN ts USING (field, term) JOIN fs USING (field)
),
title AS (SELECT query_id, doc_key, sum(w) AS s FROM contrib WHERE field = 'title' GROUP BY ALL),
body AS (SELECT query_id, doc_key, sum(w) AS s FROM contrib WHERE field = 'body' GROUP BY ALL),
scored AS (SELECT t.query_id, t.doc_key, t.s + coalesce(b.s, 0) AS score FROM title t LEFT JOIN body b USING (query_id, doc_key))
"""


def _ranked_sql(requests: str) -> str:
    return (
        "WITH "
        + _SCORES.replace("__REQUESTS__", requests)
        + """, ranked AS (
  SELECT query_id, doc_key, round(score, 6) AS score,
         row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_key) AS rank
  FROM scored)
"""
    )


_BEST_TEN = " SELECT query_id, rank, score, doc_key FROM ranked WHERE rank <= 10"

# The ten best hits per request.
TOP_K_HITS_SQL = _ranked_sql(SPLIT_SEARCH_INPUT_SQL) + _BEST_TEN

# The ten best hits per request, by title alone.
SEARCH_TITLE_SQL = _ranked_sql(f"SELECT query_id, title_query, NULL AS body_query FROM ({SPLIT_SEARCH_INPUT_SQL})") + _BEST_TEN

# The ten best hits of the requests with words for bodies.
SEARCH_TITLE_AND_BODY_SQL = _ranked_sql(f"SELECT * FROM ({SPLIT_SEARCH_INPUT_SQL}) WHERE body_query IS NOT NULL") + _BEST_TEN

# The ten best hits of the default search, for null or empty requests.
SEARCH_DEFAULT_SQL = (
    _ranked_sql(
        "SELECT DISTINCT query_id, 'Amazon' AS title_query, NULL AS body_query FROM search_requests "
        "WHERE search_input IS NULL OR search_input = ''"
    )
    + _BEST_TEN
)

_DISPLAYED = f""" SELECT r.query_id, r.rank, r.score, r.doc_key, d.customer_id, d.product_id, d.product_title, d.star_rating,
       CASE WHEN d.verified_purchase THEN '✔️' WHEN NOT d.verified_purchase THEN '' END AS verified_purchase,
       replace(replace(d.review_body, '<br />', ''), '&#34;', '') AS review_body,
       strftime(d.review_date, '%Y-%m-%d') AS review_date
FROM ranked r JOIN ({REVIEW_DOCUMENTS_SQL}) d USING (doc_key)"""

# Display rows of the ten best hits per request.
SEARCH_REVIEWS_SQL = _ranked_sql(SPLIT_SEARCH_INPUT_SQL) + _DISPLAYED + " WHERE r.rank <= 10"

# Display rows down to the deepest page that a pick is on.
PICKED_RESULTS_SQL = (
    _ranked_sql(SPLIT_SEARCH_INPUT_SQL)
    + _DISPLAYED
    + """ JOIN (SELECT query_id, (greatest(max(page), 0)::BIGINT + 1) * 10 AS depth FROM hit_selections GROUP BY query_id) p USING (query_id)
WHERE r.rank <= p.depth"""
)
