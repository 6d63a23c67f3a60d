"""Replay stored tables as streams to backfill live tables with historical data."""

import hashlib
import math
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame

from rigsight.sources import filesystem
from rigsight.sources.tables import read_table, table_path
from rigsight.workspace import Output

MIN_BATCHES = 3

_MAX_FILES_PER_BATCH = 10_000


def files_per_batch(n_files: int) -> int:
    """Return a batch size that splits a backlog of files into several bounded micro-batches."""
    even_split_size = math.ceil(n_files / MIN_BATCHES)
    max_size_for_min_batches = (n_files - 1) // (MIN_BATCHES - 1)
    return max(min(even_split_size, max_size_for_min_batches, _MAX_FILES_PER_BATCH), 1)


def replay_table(
    data_dir: str, table_name: str, output: Output, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read the selected columns of an input table as a file stream, using the declared schema.

    If the table initially has too few files for several micro-batches, they are staged as smaller chunks
    and streamed from there. Each file is staged once per output folder, so a resumed stream sees only new data.
    """
    spark = output.spark
    source_df = read_table(spark, data_dir, table_name).selectExpr(*columns)
    files = source_df.inputFiles()
    staging = Output(spark, output.path(f"{table_name}_deliveries"))
    if len(files) >= MIN_BATCHES and not filesystem.exists(spark, staging.folder):
        path = table_path(data_dir, table_name)
        n_files = len(files)
    else:
        path = f"{staging.folder}/*"
        n_files = sum(_ensure_file_chunks(file, source_df, staging) for file in files)
    return (
        spark.readStream.schema(source_df.schema)
        .option("maxFilesPerTrigger", files_per_batch(n_files))
        .parquet(path)
    )


def _ensure_file_chunks(file_uri: str, source_df: DataFrame, staging: Output) -> int:
    """Stage a source file as smaller chunks if not already staged, and return the chunk count."""
    spark = staging.spark
    uri_hash = hashlib.sha256(file_uri.encode()).hexdigest()
    if not filesystem.is_write_complete(spark, staging.path(uri_hash)):
        file_df = source_df.filter(
            source_df.metadataColumn("_metadata")["file_path"].endswith(
                urlparse(file_uri).path
            )
        )
        rows_per_chunk = math.ceil(
            file_df.count() / (MIN_BATCHES * spark.sparkContext.defaultParallelism)
        )
        staging.save(uri_hash, file_df, maxRecordsPerFile=str(rows_per_chunk))
    return sum(
        name.endswith(".parquet")
        for name in filesystem.list_child_names(spark, staging.path(uri_hash))
    )
