"""Write a partitioned table's files directly from Python tasks, for cases where Spark's writer is slow.

Spark's writer processes nested arrays element by element and commits each small partition folder from a
single thread. A *sink* must be the last transformation on a DataFrame that is then passed to :class:`Output`
under the same table name. The sink writes each task's rows and yields none, while Spark still overwrites the
table and marks it complete. A retried task overwrites its own files, so its input must be deterministic.
Partition values must be plain strings that need no path escaping. On file systems that Arrow can't access,
the sink passes all rows through for Spark to write.
"""

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext

from rigsight.kernels.arrays import group_indices_by_key
from rigsight.sources import filesystem
from rigsight.workspace import Output

ROW_GROUP_BYTES = 16 << 20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Sink = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def parquet_sink(output: Output, table_name: str, partition_by: str) -> Sink:
    """Return a sink that writes one Parquet file per task and partition."""
    return _make_sink(_write_parquet, output, table_name, partition_by)


def text_sink(output: Output, table_name: str, partition_by: str) -> Sink:
    """Return a sink that writes one text file per partition. A partition's lines must be contiguous in one task."""
    return _make_sink(_write_text, output, table_name, partition_by)


def _make_sink(
    write_fn: Callable, output: Output, table_name: str, partition_by: str
) -> Sink:
    uri = filesystem.full_uri(output.spark, output.path(table_name))
    try:
        fs, table_dir = FileSystem.from_uri(uri)
        fs.get_file_info(table_dir)
    except (pa.ArrowException, OSError):
        return iter
    return lambda batches: write_fn(batches, uri, partition_by)


def _write_text(
    batches: Iterator[pa.RecordBatch], uri: str, column: str
) -> Iterator[pa.RecordBatch]:
    (fs, table_dir), temp_name = (
        FileSystem.from_uri(uri),
        f".attempt-{TaskContext.get().taskAttemptId()}",
    )
    chunks = (
        (key, batch.take(indices))
        for batch in batches
        for key, indices in _group_rows_in_order(batch, column)
    )
    for (value,), partition_chunks in itertools.groupby(chunks, lambda chunk: chunk[0]):
        partition_dir = f"{table_dir}/{column}={value or _NULL_PARTITION}"
        fs.create_dir(partition_dir)
        with fs.open_output_stream(
            f"{partition_dir}/{temp_name}", compression=None
        ) as file:
            for _, rows in partition_chunks:
                lines = pc.fill_null(
                    rows.drop_columns(column)[0].cast(pa.large_binary()), b""
                )
                file.write(b"\n".join(lines.to_pylist()) + b"\n")
        fs.move(f"{partition_dir}/{temp_name}", f"{partition_dir}/part-00000.txt")
    yield from ()


def _group_rows_in_order(batch: pa.RecordBatch, column: str) -> list[tuple]:
    return sorted(group_indices_by_key(batch, [column]), key=lambda group: group[1][0])


def _write_parquet(
    batches: Iterator[pa.RecordBatch], uri: str, column: str
) -> Iterator[pa.RecordBatch]:
    (fs, table_dir), task, writers = FileSystem.from_uri(uri), TaskContext.get(), {}
    temp_name = f".attempt-{task.taskAttemptId()}"
    final_name = f"part-{task.partitionId():05d}.zstd.parquet"
    with ExitStack() as stack:
        for value, row_group in _iter_row_groups(batches, column):
            partition_dir = f"{table_dir}/{column}={value}"
            if partition_dir not in writers:
                fs.create_dir(partition_dir)
                scalar_cols = [
                    field.name
                    for field in row_group.schema
                    if not pa.types.is_nested(field.type)
                ]
                options = {
                    "compression": "zstd",
                    "use_dictionary": False,
                    "write_statistics": scalar_cols,
                }
                writer = pq.ParquetWriter(
                    f"{partition_dir}/{temp_name}", row_group.schema, fs, **options
                )
                writers[partition_dir] = stack.enter_context(writer)
            writers[partition_dir].write_table(row_group)
    for partition_dir in writers:
        fs.move(f"{partition_dir}/{temp_name}", f"{partition_dir}/{final_name}")
    yield from ()


def _iter_row_groups(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[str, pa.Table]]:
    """Buffer rows by partition value and yield size-bounded row groups without the partition column."""
    buffers = defaultdict(list)
    buffered_bytes = defaultdict(int)
    for batch in batches:
        for (value,), indices in group_indices_by_key(batch, [column]):
            rows = (
                batch if len(indices) == len(batch) else batch.take(indices)
            ).drop_columns(column)
            buffers[value].append(rows)
            buffered_bytes[value] += rows.nbytes
            if buffered_bytes[value] >= ROW_GROUP_BYTES:
                del buffered_bytes[value]
                yield value, pa.Table.from_batches(buffers.pop(value))
    yield from (
        (value, pa.Table.from_batches(buffer)) for value, buffer in buffers.items()
    )
