"""Corpus table schemas and DataFrame helpers shared by all operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from rigsight.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string, answer string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Results are keyed by content hash, since ids may be null or duplicated. A null text has an empty digest.
TEXT_DIGEST = "coalesce(unhex(md5(text)), X'')"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def nest_original_columns(df: DataFrame, **working_columns: str | Column) -> DataFrame:
    """Nest all input columns in the ``original`` struct to avoid name collisions with the working columns."""
    columns = (
        expr(value) if isinstance(value, str) else value
        for value in working_columns.values()
    )
    return df.select(struct("*"), *columns).toDF("original", *working_columns)


def restore_original_columns(
    df: DataFrame, **result_columns: str | Column
) -> DataFrame:
    """Restore the columns nested by :func:`nest_original_columns`, and add or overwrite the result columns."""
    columns = {
        name.lower(): df["original"][name].alias(name)
        for name in df.schema["original"].dataType.names
    }
    for name, value in result_columns.items():
        columns[name.lower()] = (
            expr(value) if isinstance(value, str) else value
        ).alias(name)
    return df.select(*columns.values())


def filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Filter documents by a condition on an operator's output, leaving the input columns unchanged."""
    standard_columns = {
        name: name
        for name in ("doc_id", "text", "lang", "source", "n_chars")
        if name in docs.columns
    }
    return restore_original_columns(
        operator(nest_original_columns(docs, **standard_columns)).filter(condition)
    )


def repartition_single_file(df: DataFrame) -> DataFrame:
    """Repartition single-file input across all cores. Such a file often has one row group, so one task reads it."""
    if len(df.inputFiles()) != 1:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.selectExpr("sum(octet_length(text))").first()[0] or 0
