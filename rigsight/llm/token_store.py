"""Store token ids in seekable Zstandard files, with random access to individual documents.

A store is a directory with three parts:

``frames``    the data files, with one frame of little-endian ids per document (see :mod:`.seekable`)
``index``     a table mapping each ``doc_id`` to its ``file`` and ``frame``
``manifest``  a table of the files in order, with the ``id_bytes`` and ``first_token`` of each

Executors write and read the files directly. Every task attempt uses a unique file name, and only files
listed in the manifest are read, so a failed or retried task can't corrupt the store.
"""

import re
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from rigsight.kernels.arrays import group_indices_by_key
from rigsight.llm.corpus import count_text_bytes
from rigsight.llm.encoding import Encoder
from rigsight.llm.seekable import FrameReader, FrameWriter
from rigsight.llm.words import counts_to_offsets, iter_text_slices
from rigsight.operators.groups import join_summary, summarize
from rigsight.operators.ordering import with_running_totals
from rigsight.sources import filesystem
from rigsight.workspace import Output, task_count

_INDEX_COLUMNS = (
    "doc_id bigint, file_no int, file string, frame bigint, n_tokens bigint"
)

# Target bytes of input text per file. Larger files improve the hit rate of the encoder's word cache.
FILE_TEXT_BYTES = 48 << 20

_BYTES_PER_BATCH = 4 << 20


def write_tokens(
    docs: DataFrame,
    output: Output,
    tokenizer_path: str,
    end_id: int = 0,
    n_files: int | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and write the ids in ``doc_id`` order. Return the manifest.

    Null text is treated as empty. Every row gets a frame: null ids sort last, and duplicate ids are
    ordered by a hash of their text. Token ids use two bytes if the vocabulary fits, otherwise four.
    ``tokenizer_path`` is a ``tokenizers`` file on the driver.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else 4
    )
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)
    frames_uri = filesystem.full_uri(spark, output.path("frames"))

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = iter_text_slices(batches, _BYTES_PER_BATCH)
        if (batch := next(slices, None)) is None:
            return
        encoder = Encoder(tokenizer_bc.value)
        file_name = f"part-{batch['file_no'][0].as_py():06}-{uuid.uuid4().hex}.zst"
        fs, path = _resolve_filesystem(frames_uri)
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=_BYTES_PER_BATCH
        ) as stream:
            writer = FrameWriter(stream)
            while batch is not None:
                ids, offsets = encoder.encode(batch["text"])
                terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                    f"<u{id_bytes}"
                )
                end_offsets = offsets[1:] + np.arange(1, len(offsets))
                frames = [
                    writer.append(document.tobytes())
                    for document in np.split(terminated_ids, end_offsets[:-1])
                ]
                location = {
                    "file": [file_name] * len(frames),
                    "frame": frames,
                    "n_tokens": np.diff(offsets) + 1,
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "file_no": batch["file_no"]} | location
                )
                batch = next(slices, None)
            writer.finish()
        # Python workers are reused, so free the encoder's memory before later stages run.
        del encoder
        pa.default_memory_pool().release_unused()

    n_files = n_files or max(
        count_text_bytes(docs) // FILE_TEXT_BYTES + 1,
        spark.sparkContext.defaultParallelism,
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_docs = (
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        .repartitionByRange(n_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("file_no", spark_partition_id())
    )
    index = output.save("index", sorted_docs.mapInArrow(write_file, _INDEX_COLUMNS))
    file_stats = summarize(
        index, ["file_no", "file"], n_documents="count(*)", n_tokens="sum(n_tokens)"
    )
    totals = with_running_totals(
        file_stats, [], "file_no", "file_no div 4096", {"reached": "n_tokens"}
    )
    manifest = totals.selectExpr(
        *file_stats.columns,
        "reached - n_tokens AS first_token",
        f"{id_bytes} AS id_bytes",
    )
    return output.save("manifest", manifest)


def read_tokens(
    spark: SparkSession,
    folder: str,
    doc_ids: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` from a store.

    If ``doc_ids`` is given, only the frames for its ``doc_id`` values are read. ``ids`` is an array, or
    binary little-endian 32-bit integers if ``packed`` is set. A corrupt frame fails the job.
    """
    index = (
        spark.read.schema(_INDEX_COLUMNS)
        .parquet(f"{folder}/index")
        .select("doc_id", "file", "frame")
    )
    if doc_ids is not None:
        index = index.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    manifest = spark.read.parquet(f"{folder}/manifest").select(
        "file", "file_no", "first_token", "id_bytes"
    )
    frames_uri = filesystem.full_uri(spark, f"{folder}/frames")

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(frames_uri)
        for batch in batches:
            for (file_name, first_token, id_bytes), rows in group_indices_by_key(
                batch, ["file", "first_token", "id_bytes"]
            ):
                with fs.open_input_file(f"{path}/{file_name}") as stream:
                    yield from _read_document_batches(
                        FrameReader(stream),
                        batch.take(rows),
                        first_token,
                        id_bytes,
                        packed,
                    )

    requests = join_summary(index, manifest, ["file"]).repartitionById(
        task_count(spark), "file_no"
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return requests.sortWithinPartitions("file_no", "frame").mapInArrow(
        read_frames, schema
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop and Arrow have different names for the S3 scheme.
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _read_document_batches(
    reader: FrameReader,
    requests: pa.RecordBatch,
    first_token: int,
    id_bytes: int,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    frames = requests["frame"].to_numpy()
    token_offsets = reader.payload_bounds // id_bytes
    counts = np.diff(token_offsets)[frames]
    batch_ids = counts_to_offsets(4 * counts)[:-1] // _BYTES_PER_BATCH
    for rows in np.split(
        np.arange(len(frames)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        ids = np.frombuffer(
            b"".join(map(reader.payload, frames[rows])), f"<u{id_bytes}"
        ).astype("<i4")
        offsets = counts_to_offsets(counts[rows]).astype(np.int32)
        if packed:
            ids_column = pa.Array.from_buffers(
                pa.binary(),
                len(rows),
                [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)],
            )
        else:
            ids_column = pa.ListArray.from_arrays(offsets, ids)
        location = {
            "start": first_token + token_offsets[frames[rows]],
            "n_tokens": counts[rows],
        }
        yield pa.record_batch(
            {"doc_id": requests["doc_id"].take(rows)} | location | {"ids": ids_column}
        )
