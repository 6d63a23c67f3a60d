"""Jobs that run the corpus operators with production settings on a directory of corpus tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rigsight.llm.boilerplate import remove_boilerplate
from rigsight.llm.corpus import read_corpus_table, repartition_single_file
from rigsight.llm.decontamination import flag_leaks
from rigsight.llm.kneser_ney import fit_trigram_model
from rigsight.llm.mixing import TemperedTarget, sample_mixture, with_tokens_and_topic
from rigsight.llm.near_duplicates import jaccard_join
from rigsight.llm.neighbours import build_index
from rigsight.llm.quality import flag_quality
from rigsight.llm.sharding import DOCUMENT_SIZE, write_shards
from rigsight.llm.token_store import read_tokens, write_tokens
from rigsight.llm.toxicity import fit_chain, score_toxicity
from rigsight.operators.groups import join_summary, summarize
from rigsight.workspace import Output

# Large sources are downweighted most. The sample is small enough for rare languages to reach their target share.
MIX_TARGETS = {
    "topic": TemperedTarget(0.7),
    "lang": TemperedTarget(0.7),
    "source": TemperedTarget(0.5),
}
MIX_TOKEN_SHARE = 0.6

N_SHARDS = 8

TOKENIZER_FILE = "byte_bpe_50k.json"


def rate_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score documents with a classifier chain (spam, then toxic) fit on the corpus labels. Reject only on toxic."""
    spark = docs.sparkSession
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS spam", "toxic"
    )
    chain = fit_chain(
        read_corpus_table(spark, data_dir, "documents"), labels, ["spam", "toxic"]
    )
    return score_toxicity(repartition_single_file(docs), chain, reject_on=["toxic"])


def mix_to_targets(docs: DataFrame) -> DataFrame:
    """Flag the documents selected for the training mix as ``sampled``."""
    return sample_mixture(with_tokens_and_topic(docs), MIX_TARGETS, MIX_TOKEN_SHARE)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to match the target token proportions by source, language and topic."""
    mixed = mix_to_targets(read_corpus_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def hilbert_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as eight shards that can be pruned by language, source and length, and list their contents.

    Shards are balanced by row count, so ``grown_shard`` is null: adding a shard requires a full reshard.
    """
    shards = write_shards(
        read_corpus_table(spark, data_dir, "documents"),
        Output(spark, output_dir),
        N_SHARDS,
    )
    return shards.selectExpr(
        "doc_id",
        f"{DOCUMENT_SIZE} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, then read back each document's offset, length and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    output = Output(spark, output_dir)
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_tokens(
        read_corpus_table(spark, data_dir, "documents"), output, str(tokenizer_path)
    )
    stored_tokens = read_tokens(spark, output.folder, packed=True)
    return stored_tokens.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities, and whether it is rejected."""
    scored = rate_toxicity(read_corpus_table(spark, data_dir, "documents"), data_dir)
    return scored.select("doc_id", "rejected", "toxic_probability", "spam_probability")


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines that five or more sources share."""
    return remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and maximum overlap."""
    flagged = flag_leaks(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return flagged.selectExpr(
        "doc_id", "contaminated", "array_size(leaked_items) AS n_items", "overlap"
    )


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on documents labelled good, and flag the best 85% per language to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_labels = summarize(
        read_corpus_table(spark, data_dir, "labels"),
        ["doc_id"],
        good="min(quality)",
        bad="max(toxic)",
    )
    training_docs = join_summary(
        docs,
        doc_labels.filter("good = 1 AND bad IS DISTINCT FROM 1").select("doc_id"),
        ["doc_id"],
    )
    scored = flag_quality(docs, fit_trigram_model(training_docs))
    return scored.select(
        "doc_id", "lang", "n_tokens", "perplexity", "threshold", "keep"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(embeddings.filter("vec_id % 50 = 0"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count its matches at an 80% Jaccard similarity threshold."""
    joined = jaccard_join(read_corpus_table(spark, data_dir, "documents"))
    return joined.select("doc_id", "class_id", "n_links")


JOBS = (
    toxicity_scores,
    perplexity_filter,
    boilerplate_removal,
    near_duplicate_classes,
    benchmark_leaks,
    source_mix,
    hilbert_shards,
    token_files,
    nearest_neighbours,
)
