"""Conversions between Arrow data and NumPy arrays."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_VALUES_PER_BATCH = 100_000


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_lists(values: np.ndarray) -> pa.Array:
    """Convert an array's rows to Arrow lists, with one nesting level per additional axis."""
    lists = pa.array(values.reshape(-1))
    for width in values.shape[:0:-1]:
        lists = pa.ListArray.from_arrays(
            np.arange(0, len(lists) + 1, width, dtype=np.int32), lists
        )
    return lists


def group_indices_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each distinct key in a batch with its row indices."""
    indexed_table = pa.table(
        {**{key: batch[key] for key in keys}, "row": np.arange(batch.num_rows)}
    )
    groups = indexed_table.group_by(list(keys), use_threads=False).aggregate(
        [("row", "list")]
    )
    for key, row_indices in zip(
        zip(*(groups[key].to_pylist() for key in keys)), groups["row_list"]
    ):
        yield key, row_indices.values.to_numpy()


def to_records(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield a batch's rows as dictionaries, converting lists to NumPy arrays."""
    for row in zip(*batch.columns):
        values = (
            cell.values.to_numpy() if isinstance(cell, pa.ListScalar) else cell.as_py()
            for cell in row
        )
        yield dict(zip(batch.schema.names, values))


def to_batches(records: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Buffer dictionaries into record batches of bounded size. Missing columns are filled with null."""
    buffer, n_values = [], 0
    for record in records:
        buffer.append(record)
        n_values += sum(getattr(value, "size", 1) for value in record.values())
        if n_values >= _VALUES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema=schema)
            buffer, n_values = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema=schema)
