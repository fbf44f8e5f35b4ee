"""From raw documents to a training mix: drop toxic texts, repeated passages, near copies and benchmark leaks, then weigh the sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import benchmarks, jobs, mixing, near_texts, passages, toxicity
from revlens.sources.staging import stage_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half; null texts stay."""
    model = jobs.toxicity_model(spark, docs, tables_dir)
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return passages.remove_repeated_passages(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_texts.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmarks.without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated passages", drop_repeated_passages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables_dir), label=name.replace(" ", "-"))
    return docs
