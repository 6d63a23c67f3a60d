"""Apply NumPy kernels to bounded chunks of gapless series, and merge the partial results."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rigsight.kernels.arrays import to_batches, to_records
from rigsight.operators.ordering import assign_overlapping_blocks
from rigsight.workspace import task_count

CHUNK_STEPS = 32_768


@dataclass(frozen=True)
class Chunk:
    """Consecutive rows of a series. ``own`` selects this chunk's rows; the rest overlap with adjacent chunks."""

    rows: pa.Table
    own: slice

    def first(self, column: str):
        """Return a column's value in the first row."""
        return self.rows[column][0].as_py()

    @property
    def shifted(self) -> np.ndarray:
        """The values minus the series' first value: consistent across chunks, and 0 for a constant series."""
        return self.rows["observed"].to_numpy() - self.first("first_value")


def keyed_schema(df: DataFrame, keys: Sequence[str], columns_ddl: str) -> StructType:
    """Return a nullable schema of the DataFrame's key columns followed by those in ``columns_ddl``."""
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(columns_ddl)]
    ).toNullable()


def map_chunks(
    series: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Chunk], dict],
    columns_ddl: str,
    before: int | str = 0,
    after: int = 0,
) -> DataFrame:
    """Apply a kernel to each chunk of gapless series. ``columns_ddl`` describes its output; the keys are prepended."""
    chunk_size = CHUNK_STEPS
    schema = keyed_schema(series, keys, columns_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("step_no")
        start = rows["block"][0].as_py() * chunk_size - rows["step_no"][0].as_py()
        result = kernel(
            Chunk(rows, slice(start, min(start + chunk_size, rows.num_rows)))
        )
        n_rows = len(next(iter(result.values())))
        return pa.table(
            {key: pa.repeat(rows[key][0], n_rows) for key in keys} | result,
            schema=arrow_schema,
        )

    blocks = assign_overlapping_blocks(series, before, after, chunk_size)
    partitioned = blocks.repartition(task_count(series.sparkSession), *keys, "block")
    return partitioned.groupBy(*keys, "block").applyInArrow(apply_kernel, schema)


def map_parts(
    partials: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as dicts. Intended for few rows holding large arrays."""
    arrow_schema = to_arrow_schema(schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_batches(
            transform(record for batch in batches for record in to_records(batch)),
            arrow_schema,
        )

    return partials.mapInArrow(transform_partition, schema)


def merge_parts(
    partials: DataFrame,
    keys: Sequence[str],
    merge: Callable[[Iterator[dict]], dict],
    columns_ddl: str,
    cheap: bool = False,
) -> DataFrame:
    """Reduce each key's partial results to one row by streaming them through ``merge``.

    Set ``cheap`` to let Spark size the partitions by bytes, so that a few keys don't start a worker on every core.
    """

    def merge_groups(records: Iterator[dict]) -> Iterator[dict]:
        for group_key, group in itertools.groupby(
            records, lambda record: {key: record[key] for key in keys}
        ):
            yield group_key | merge(group)

    partitioned = (
        partials.repartition(*keys)
        if cheap
        else partials.repartition(task_count(partials.sparkSession), *keys)
    )
    return map_parts(
        partitioned.sortWithinPartitions(*keys),
        merge_groups,
        keyed_schema(partials, keys, columns_ddl),
    )
