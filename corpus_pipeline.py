"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage consumes the full output of the previous stage. All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from rigsight.llm.corpus import filter_by_operator, read_corpus_table
from rigsight.llm.decontamination import flag_leaks
from rigsight.llm.jobs import N_SHARDS, mix_to_targets, rate_toxicity
from rigsight.llm.near_duplicates import drop_near_duplicates
from rigsight.llm.sharding import assign_shards
from rigsight.workspace import Output


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the classifier chain. Null and empty texts are kept."""
    return filter_by_operator(
        docs, lambda df: rate_toxicity(df, sf_dir), "NOT rejected"
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates. All null texts are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return filter_by_operator(
        docs, lambda df: flag_leaks(df, benchmark), "NOT contaminated"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target proportions by source, language and topic. Null is treated as its own category."""
    return filter_by_operator(docs, mix_to_targets, "sampled")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order all rows along the Hilbert curve and add ``curve_index``, ``shard`` and ``slot``."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``. Each stage's output is written to Parquet and read back by the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output = Output(spark, output_dir)
    for name, stage in STAGES:
        docs = output.save(name, stage(spark, docs, sf_dir))
    return docs
