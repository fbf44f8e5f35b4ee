"""Full-text search over reviews as joins and aggregates.

A review matches a search if its title has any of the search's words; words
searched for in bodies only add to the score.  Scoring is BM25 (Robertson and
Zaragoza, 2009) with a positive IDF, summed over query words, a repeated one
counting each time:
``ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))``
Statistics cover the whole corpus, not just the matches.

Many reviews share a title and many requests a search, so the work is done once
per distinct search and distinct title.  Bodies are scored only where the title
matches.  A text's words lie in one row with their counts, so a match is scored
where the text is read.  There can be as many matches as searches times texts;
they are never stored or moved.  Small parts of the texts tell a score that a
search's hits reach at least; texts that can't reach it are passed over, and only
the few that do are moved.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.text import tokens
from revlens.sources.staging import TEXT_CODEC, path_exists, stage_table

# BM25 parameters: term-frequency saturation and length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75

# Number of hits a search returns.
DEFAULT_TOP_K = 10

# Index field name for each searchable document column.
SEARCH_FIELDS = {"title": "product_title", "body": "review_body"}

# Decimal places a score is rounded to before ranking, so ties are stable.
SCORE_DIGITS = 6

# Columns of a stored index's tables.
_STORED = {
    "documents": "doc_key string, title_key string, title_terms int, body_terms int, title map<string,int>, body map<string,int>",
    "titles": "shard int, term string, title_key string, dl int, tf int",
}

# Folders that a stored index spreads its words over; a search reads only those of its own words.
SHARDS = 64

# Texts are searched in parts, each so many times larger than the one before, until one has no more than SMALLEST_PART.
PART_STEP = 32
SMALLEST_PART = 4096

# Searches are sent to the texts in blocks of about so many words.
WORDS_SENT = 400_000


@dataclass(frozen=True)
class SearchIndex:
    """``documents`` (doc_key, title_key, title_terms, body_terms: the lengths of both fields in words, and title, body:
    how often each has which word) and the distinct ``titles`` by word (shard, term, title_key, tf, dl)."""

    documents: DataFrame
    titles: DataFrame


@dataclass(frozen=True)
class Searches:
    """``requests`` (query_id, title_query, body_query, depth), their distinct ``searches`` (search, title_query,
    body_query, depth) and the searches' ``terms`` (search, field, shard, term, qtf)."""

    requests: DataFrame
    searches: DataFrame
    terms: DataFrame

    def terms_of(self, field: str) -> DataFrame:
        return self.terms.where(F.col("field") == field).drop("field")


def document_key(columns: list[str]) -> Column:
    """A stable identity for a row: md5 over the md5 of each value's text.

    A null value contributes ``-``; rows equal on every column share a key.
    """
    parts = [F.coalesce(F.md5(F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.md5(F.concat(*parts))


def count_words(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``texts`` with each text column replaced: for ``{"body": "review_body"}`` by ``body``, a map of its distinct
    words to their counts, and ``body_terms``, its length in words.  Null texts have no words."""
    keys = [c for c in texts.columns if c not in columns.values()]
    # Equal words are neighbours once sorted, so a word's count is the distance to where the next one begins.
    words = texts.select(*keys, *[F.coalesce(F.sort_array(tokens(F.col(c))), F.array().cast("array<string>")).alias(f) for f, c in columns.items()])
    def begins(f: str) -> Column:
        return F.array_compact(F.transform(f, lambda word, i: F.when((i == 0) | (word != F.get(F.col(f), i - 1)), i)))

    def counts(f: str) -> Column:
        first = F.col(f"{f}_begins")
        distinct = F.transform(first, lambda at: F.get(F.col(f), at))
        return F.map_from_arrays(distinct, F.transform(first, lambda at, i: F.coalesce(F.get(first, i + 1), F.size(f)) - at))

    words = words.select("*", *[begins(f).alias(f"{f}_begins") for f in columns])
    return words.select(*keys, *[F.size(f).alias(f"{f}_terms") for f in columns], *[counts(f).alias(f) for f in columns])


def postings(texts: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """(term, keys, dl, tf): each distinct word of a text column, with its count and the text's length in words.

    Words are counted within their row, so nothing is shuffled.
    """
    counted = count_words(texts.select(*keys, column), {"words": column})
    # explode_outer plus a null filter on the term: a plain explode makes the
    # optimizer infer a filter on the map and push it below the projection,
    # which would run the tokenizer again.
    every = counted.select(*keys, F.col("words_terms").alias("dl"), F.explode_outer("words").alias("term", "tf"))
    return every.where("term IS NOT NULL").select("term", *keys, "dl", "tf")


def term_postings(docs: DataFrame) -> DataFrame:
    """(field, term, doc_key, tf, dl) of both searchable fields of every document."""
    parts = [postings(docs, c, ["doc_key"]).select(F.lit(f).alias("field"), "term", "doc_key", "tf", "dl") for f, c in SEARCH_FIELDS.items()]
    return parts[0].unionByName(parts[1])


def _shard(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(SHARDS)).cast("int")


def build_index(docs: DataFrame) -> SearchIndex:
    """The index of ``docs`` (doc_key, product_title, review_body)."""
    keyed = docs.select("doc_key", F.md5("product_title").alias("title_key"), *SEARCH_FIELDS.values())
    titles = postings(keyed.select("title_key", "product_title").distinct(), "product_title", ["title_key"])
    return SearchIndex(count_words(keyed, SEARCH_FIELDS), titles.withColumn("shard", _shard(F.col("term"))))


def write_segment(index: SearchIndex, path: str, segment: str, mode: str = "errorifexists") -> None:
    """Store an index as one segment of the index at ``path``.

    Words of titles lie in ``SHARDS`` folders by hash, so a search reads only
    those it needs; a very common word is spread over several files of its
    folder.  Words of bodies stay with their documents, which takes less room
    than the text, while a row for each would take many times more.
    """
    dealt = index.titles.repartitionByRange("shard", "term", "title_key").sortWithinPartitions("shard", "term", "title_key")
    dealt.write.mode(mode).partitionBy("shard").parquet(f"{path}/titles/segment={segment}", compression=TEXT_CODEC)
    index.documents.write.mode(mode).parquet(f"{path}/documents/segment={segment}", compression=TEXT_CODEC)  # last, since it tells what is done


def add_to_index(docs: DataFrame, path: str, segment: str) -> None:
    """Add ``docs`` to the index stored at ``path``, which is begun if there is none.

    Documents that the index has already are left out, so reviews can be
    delivered twice.  Earlier segments are not touched.
    """
    if path_exists(docs.sparkSession, f"{path}/documents"):
        docs = docs.join(read_index(docs.sparkSession, path).documents.select("doc_key"), "doc_key", "left_anti")
    write_segment(build_index(docs), path, segment)


def read_index(spark: SparkSession, path: str) -> SearchIndex:
    """All segments of a stored index as one; it scores as if it had been built at once."""
    documents, titles = (spark.read.schema(f"{columns}, segment string").parquet(f"{path}/{name}").drop("segment") for name, columns in _STORED.items())
    return SearchIndex(documents, titles.distinct())  # segments may share titles


def prepare_searches(requests: DataFrame) -> Searches:
    """The distinct searches among ``requests`` (query_id, title_query, body_query, and depth: how many hits it wants)."""
    same = ["title_query", "body_query"]
    searches = stage_table(requests.groupBy(*same).agg(F.min("query_id").alias("search"), F.max("depth").alias("depth")), label="searches")
    words = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), tokens(F.col(f"{f}_query")).alias("words")) for f in SEARCH_FIELDS]))
    terms = searches.select("search", words.alias("w")).select("search", "w.field", F.explode("w.words").alias("term"))
    terms = terms.groupBy("search", "field", "term").agg(F.count(F.lit(1)).alias("qtf")).withColumn("shard", _shard(F.col("term")))
    return Searches(requests, searches, stage_table(terms, label="search-terms"))


def inverse_frequency(df: Column, n_docs: int) -> Column:
    return F.ln(F.lit(1.0) + (F.lit(n_docs) - df + F.lit(0.5)) / (df + F.lit(0.5)))


def saturation(tf: Column, dl: Column, avgdl: float, k1: float = BM25_K1, b: float = BM25_B) -> Column:
    """The share of a word's weight that a text of ``dl`` words earns by having it ``tf`` times."""
    return tf / (tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * dl / F.lit(avgdl)))


def bm25_score(wanted: Column, counts: Column, dl: Column, avgdl: float) -> Column:
    """The score of a text by its word ``counts`` for the ``wanted`` words (term, weight)."""

    def add(total: Column, word: Column) -> Column:
        tf = F.coalesce(F.try_element_at(counts, word["term"]), F.lit(0))
        return total + word["weight"] * saturation(tf, dl, avgdl)

    return F.aggregate(wanted, F.lit(0.0), add)


def _weighted(terms: DataFrame, found_in: DataFrame, n_docs: int, name: str) -> DataFrame:
    """(search, name): the words of each search that any text has, with the most that each adds to a score, highest first."""
    weight = F.col("qtf") * inverse_frequency(F.col("df"), n_docs) * F.lit(BM25_K1 + 1.0)
    word = F.struct((weight * F.col("share")).alias("most"), "term", weight.alias("weight"))
    return terms.join(found_in, "term").groupBy("search").agg(F.sort_array(F.collect_list(word), asc=False).alias(name))


def _asked_for(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """The postings of the searches' words.  There are at most ``SHARDS`` shards to name, which prune the stored folders."""
    shards = [r.shard for r in terms.select("shard").distinct().collect()]
    return postings.where(F.col("shard").isin(shards)).drop("shard").join(terms.select("term").distinct(), "term", "left_semi")


def best_hits(index: SearchIndex, searches: Searches) -> DataFrame:
    """(query_id, rank, score, doc_key): each request's best documents, as many as its ``depth``.

    Scores are rounded before ranking and ties go to the smaller ``doc_key``.
    """
    most = searches.searches.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    in_title, in_body = searches.terms_of("title"), searches.terms_of("body")

    copies = index.documents.groupBy("title_key", "title_terms").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_key").alias("first_doc"))
    copies = stage_table(copies, label="title-copies")
    n_docs, words = copies.where("title_terms > 0").agg(F.coalesce(F.sum("copies"), F.lit(0)), F.sum(F.col("copies") * F.col("title_terms"))).first()
    counts = F.map_from_entries(F.collect_list(F.struct("term", "tf"))).alias("title")
    titles = _asked_for(index.titles, in_title).groupBy("title_key").agg(counts).join(copies, "title_key")
    titles = stage_table(titles, label="matching-titles")
    title_length = words / n_docs if n_docs else 1.0
    found_in = titles.select("copies", "title_terms", F.explode("title").alias("term", "tf")).groupBy("term")
    share = F.max(saturation(F.col("tf"), F.col("title_terms"), title_length)).alias("share")
    rules = _weighted(in_title, found_in.agg(F.sum("copies").alias("df"), share), n_docs, "in_title")

    if in_body.isEmpty():
        rules = stage_table(rules.withColumn("in_body", F.lit(None).cast("array<struct<most:double,term:string,weight:double>>")), label="search-weights")
        both = _first_documents(index.documents, _best_texts(titles, rules, "first_doc", most, title_length), most)
    else:
        texts = stage_table(index.documents.drop("title_key"), label="search-texts", compression=TEXT_CODEC)
        n_bodies, body_length = texts.where("body_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.avg("body_terms"), F.lit(1.0))).first()
        words = texts.select("body_terms", F.explode("body").alias("term", "tf")).join(in_body.select("term").distinct(), "term", "left_semi")
        share = F.max(saturation(F.col("tf"), F.col("body_terms"), body_length)).alias("share")
        favoured = _weighted(in_body, words.groupBy("term").agg(F.count(F.lit(1)).alias("df"), share), n_bodies, "in_body")
        rules = stage_table(rules.join(favoured, "search", "left"), label="search-weights")
        by_title = _best_texts(titles, rules.where("in_body IS NULL"), "first_doc", most, title_length)
        by_both = _best_texts(texts, rules.where("in_body IS NOT NULL"), "doc_key", most, title_length, body_length)
        both = _first_documents(index.documents, by_title, most).union(by_both.select("search", "doc_key", "score"))
    hits = top_k_hits(both.groupBy("search", "doc_key").agg(F.max("score").alias("score")), most, "search")

    asked, known = searches.requests, searches.searches.drop("depth").withColumnsRenamed({"title_query": "t", "body_query": "b"})
    asked = asked.join(known, F.col("title_query").eqNullSafe(F.col("t")) & F.col("body_query").eqNullSafe(F.col("b")))
    return asked.join(hits, "search").where("rank <= depth").select("query_id", "rank", "score", "doc_key")


def _best_texts(texts: DataFrame, rules: DataFrame, doc: str, most: int, title_length: float, body_length: float | None = None) -> DataFrame:
    """``texts`` that are among the ``most`` best of a search, with the search and their score; ties go to the smaller ``doc``.

    The last of the best texts of a part is a bound for the best of all, so
    ever larger parts are searched, each with the bound found in the one before.
    A bound lets few texts more through than there are hits, so what is moved
    grows with the searches, not with their matches.
    """
    parts, rows = [texts], texts.count()
    while rows > SMALLEST_PART:
        rows //= PART_STEP
        part = parts[-1].where(F.pmod(F.xxhash64(doc, F.lit(len(parts))), F.lit(PART_STEP)) == 0)
        parts.append(stage_table(part, label="part-of-texts"))
    order = Window.partitionBy("search").orderBy(F.col("rounded").desc(), doc)
    bounds = None
    for part in reversed(parts):
        scored = _within_reach(part, _entries(rules, bounds), doc, title_length, body_length)
        best = scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
        if part is not texts:
            bounds = stage_table(best.where(F.col("place") == most).select("search", F.col("rounded").alias("least"), F.col(doc).alias("last")), label="least-scores")
    return best.drop("place", "rounded")


def _entries(rules: DataFrame, bounds: DataFrame | None) -> DataFrame:
    """The words by which each search looks for texts, with the ``share`` of its weight that a text must earn by it.

    A text that has none of a search's first words can't reach the bound if
    all others together don't add enough (MaxScore; Turtle and Flood, 1995).
    ``before`` are the words before this one: a text that has any of them is found by that.
    """
    if bounds is None:
        rules = rules.withColumns({"least": F.lit(None).cast("double"), "last": F.lit(None).cast("string")})
    else:
        rules = rules.join(bounds, "search", "left")

    def total(most: Column) -> Column:
        return F.aggregate(most, F.lit(0.0), lambda a, b: a + b)

    words = rules.select("*", F.posexplode("in_title").alias("place", "word"))
    later = total(F.slice("in_title.most", F.col("place") + 2, F.size("in_title"))) + F.coalesce(total(F.col("in_body.most")), F.lit(0.0))
    # Bounds are rounded, so a score just below may reach them.
    missing = F.coalesce(F.col("least") - F.lit(10.0**-SCORE_DIGITS), F.lit(0.0)) - later
    words = words.withColumn("share", missing / F.col("word.weight")).where(F.col("share") * F.col("word.weight") <= F.col("word.most"))
    return stage_table(words.select("search", "in_title", "in_body", "least", "last", "share", "word.term", F.slice("in_title.term", 1, F.col("place")).alias("before")), label="search-entries")


def _within_reach(texts: DataFrame, entries: DataFrame, doc: str, title_length: float, body_length: float | None) -> DataFrame:
    """``texts`` with each search whose bound they reach, their score and the ``rounded`` one.

    Searches are sent to the texts, in blocks of a bounded size; texts have many times their size and stay where they are.
    """
    score = bm25_score(F.col("in_title"), F.col("title"), F.col("title_terms"), title_length)
    if body_length is not None:
        score = score + bm25_score(F.col("in_body"), F.col("body"), F.col("body_terms"), body_length)
    # One comparison, so that the score is worked out once for it.
    place, last = F.struct((-F.col("rounded")).alias("score"), F.col(doc).alias("doc")), F.struct((-F.col("least")).alias("score"), F.col("last").alias("doc"))
    reached = place <= F.when(F.col("least").isNotNull(), last).otherwise(F.struct(F.lit(1.0).alias("score"), F.lit("").alias("doc")))
    size = F.size("in_title") + F.size("before") + F.coalesce(F.size("in_body"), F.lit(0))
    blocks = 1 + entries.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0] // WORDS_SENT
    by_word = texts.select("*", F.explode("title").alias("term", "tf")).withColumn("earned", saturation(F.col("tf"), F.col("title_terms"), title_length))
    out = None
    for block in range(blocks):
        sent = F.broadcast(entries.where(F.pmod(F.hash("search"), F.lit(blocks)) == block))
        pairs = by_word.join(sent, "term").where(F.col("earned") >= F.col("share")).where((F.size("before") == 0) | ~F.arrays_overlap("before", F.map_keys("title")))
        found = pairs.withColumn("score", score).withColumn("rounded", F.round("score", SCORE_DIGITS)).where(reached)
        found = found.select("search", *[c for c in ("title_key", doc) if c in texts.columns], "score", "rounded")
        out = found if out is None else out.union(found)
    return out


def _first_documents(documents: DataFrame, chosen: DataFrame, most: int) -> DataFrame:
    """(search, doc_key, score) by titles alone: the ``most`` best titles of each search, with as many documents each.

    Documents of one title score alike, so those with the smallest keys come
    first; and a title can't hold a hit if ``most`` titles begin before it.
    """
    first = F.row_number().over(Window.partitionBy("title_key").orderBy("doc_key"))
    chosen = stage_table(chosen.select("search", "title_key", "score"), label="best-titles")
    documents = documents.select("title_key", "doc_key").join(chosen.select("title_key").distinct(), "title_key", "left_semi")
    return documents.withColumn("place", first).where(F.col("place") <= most).join(chosen, "title_key").select("search", "doc_key", "score")


def top_k_hits(scored: DataFrame, k: int = DEFAULT_TOP_K, query: str = "query_id") -> DataFrame:
    """The ``k`` best documents per query, with a 1-based ``rank``.

    Scores are rounded before ranking and ties go to the smaller ``doc_key``.
    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so a query matching a large share of the corpus sends at most
    ``k`` rows per map task.
    """
    w = Window.partitionBy(query).orderBy(F.col("rscore").desc(), F.col("doc_key").asc())
    ranked = scored.withColumn("rscore", F.round(F.col("score"), SCORE_DIGITS)).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(query, "rank", F.col("rscore").alias("score"), "doc_key")
