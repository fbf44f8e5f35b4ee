"""The operators applied to whole landed tables: each job takes a session and the tables' folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import benchmarks, language_model, mixing, near_texts, passages, perplexity, quality, ranked_search, secrets, toxicity, urls, vectors

#: Hosts and paths to allow or block.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def run_near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, with the one to keep."""
    return near_texts.near_duplicates(_table(spark, tables_dir, "documents"))


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, as counts and a digest of their places."""
    return secrets.secret_digest(secrets.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text")))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix with target weights per source."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def run_url_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict for every page's address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, tables_dir, "pages"), rules)


def _remainder(of: int) -> Column:
    """Deals documents out to training and held-out rows by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of, F.lit(-1))


def _training_rows(spark: SparkSession, docs: DataFrame, tables_dir: str, label: str, training: Column, most_rows: int = 20_000) -> DataFrame:
    """Labelled texts for a classifier: at most ``most_rows``, the first by a hash of their id."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col(label).alias("label")).where(training & F.col("label").isNotNull())
    return docs.select("doc_id", "text").join(F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)), "doc_id")


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, from rules learned on three quarters of the labels."""
    docs, held_out = _table(spark, tables_dir, "documents").select("doc_id", "text"), _remainder(4) == 2
    model = quality.fit_quality(_training_rows(spark, docs, tables_dir, "quality", ~held_out))
    scored = docs.select("doc_id", quality.text_statistics(F.col("text")).alias("statistics")).select("doc_id", held_out.alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """Learned from the labels of four fifths of ``docs``."""
    return toxicity.fit_toxicity(_training_rows(spark, docs, tables_dir, "toxic", _remainder(5) != 0))


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned on four fifths of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(spark, docs, tables_dir)
    scored = docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), toxicity.toxicity(F.col("text"), model)["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their places."""
    return benchmarks.benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with passages that an earlier document has, and the lines they take up."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def run_near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copies among all embeddings, with the one to keep."""
    return vectors.near_vectors(_table(spark, tables_dir, "embeddings"))


def run_text_probabilities(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """The log10 probability of every document, learned from four fifths of them.

    ``vocabulary_path`` defaults to the 32,000-piece vocabulary in the folder
    that TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = language_model.score_texts(_table(spark, tables_dir, "documents"), _remainder(5) != 1, path)
    return scored.withColumn("held_out", ~F.col("training")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_text_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like their language, with the counts behind the verdict."""
    return perplexity.judge_texts(_table(spark, tables_dir, "documents"))


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    index = ranked_search.build_index(_table(spark, tables_dir, "documents"))
    return ranked_search.search(index, _table(spark, tables_dir, "benchmark"))
