"""Read and write folders of run files, the CSV logs that a rig produces (one per run)."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_csv,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from rigsight.operators.groups import join_summary
from rigsight.operators.log_text import parse_numbers
from rigsight.operators.ordering import number_rows, over
from rigsight.operators.timeline import with_reading_time
from rigsight.schema import READING_COLUMNS, RUN_FIELDS
from rigsight.sources import filesystem
from rigsight.sources.task_files import text_sink
from rigsight.workspace import Output, listing_settings, session_defaults, task_count

# Fields are matched by position and read as strings, so numeric parsing follows a single rule.
RUN_SCHEMA = ", ".join(f"{field} string" for field in RUN_FIELDS)

# Unicode noncharacters, used as the CSV quote and delimiter to disable quoting and splitting.
_NO_QUOTE, _NO_SEPARATOR = "\uffff", "\ufffe"

_RIG_FOLDER_PATTERN = r"(?:^|/)rig-(\d+)/"

_RUN_HASH_EXPR = "sha2(concat(rig_id, '/', file_path), 256) AS run"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_BYTE_ORDER_MARK = "\ufeff"

# By default, a file stream ignores uploads more than a week older than the newest file.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class RunFolder:
    """Reader for the run files under a path that can tag each row with its source rig and file.

    Create instances with :func:`open_run_folder` or :func:`unpack_log_lines`.
    """

    spark: SparkSession
    path: str
    folder_columns: str
    options: dict[str, object]
    tag_source: Callable[[DataFrame], DataFrame]

    def lines(self) -> DataFrame:
        """Read every line of every file as ``line_text``, including headers and blank lines."""
        with session_defaults(self.spark, listing_settings(self.spark)):
            return (
                self.spark.read.options(**self.options)
                .text(self.path)
                .withColumnRenamed("value", "line_text")
            )

    def numbered_lines(self) -> DataFrame:
        """Read every line with its rig, file path and 1-based ``line_no`` within the file."""
        lines_df = self.tag_source(
            self.lines().selectExpr(
                "*",
                "_metadata.file_block_start AS split_start",
                "monotonically_increasing_id() AS read_order",
            )
        )
        numbered_df = number_rows(
            lines_df, ["rig_id", "file_path"], "split_start, read_order", "split_start"
        )
        return numbered_df.selectExpr(
            "rig_id", "file_path", "step_no + 1 AS line_no", "line_text"
        )

    def files(self) -> DataFrame:
        """List each file's rig, ``file_path``, ``location`` and size ``n_bytes`` without reading its contents."""
        with session_defaults(self.spark, listing_settings(self.spark)):
            reader = self.spark.read.schema(
                _BINARY_FILE_SCHEMA + self.folder_columns
            ).options(**self.options)
            files_df = self.tag_source(reader.format("binaryFile").load(self.path))
        return files_df.selectExpr(
            "rig_id", "file_path", "path AS location", "length AS n_bytes"
        )

    def readings(self, locations: Sequence[str] = ()) -> DataFrame:
        """Parse typed, timestamped readings, skipping headers and blank lines. Reads all files by default."""
        with session_defaults(self.spark, listing_settings(self.spark)):
            if not locations:
                return self._readings(self.spark.read, self.path)
            escaped_paths = [
                re.sub(r"[][{}*?\\]", r"\\\g<0>", location) for location in locations
            ]
            return self._readings(
                self.spark.read.option("basePath", self.path), escaped_paths
            )

    def arriving_readings(self, files_per_batch: int) -> DataFrame:
        """Stream parsed readings from files as they arrive."""
        return self._readings(
            self.spark.readStream.option("maxFilesPerTrigger", files_per_batch),
            self.path,
        )

    def arriving_lines(self, files_per_batch: int) -> DataFrame:
        """Stream raw lines, tagged with their rig and file path, from files as they arrive."""
        reader = self.spark.readStream.schema(
            f"line_text string{self.folder_columns}"
        ).options(**self.options)
        lines_df = self.tag_source(
            reader.option("maxFilesPerTrigger", files_per_batch).text(self.path)
        )
        return lines_df.select("rig_id", "file_path", "line_text")

    def _readings(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> DataFrame:
        reader = reader.schema(f"line string{self.folder_columns}").options(
            **self.options
        )
        lines_df = self.tag_source(
            reader.csv(paths, header=True, sep=_NO_SEPARATOR, quote=_NO_QUOTE)
        )
        # Truncate extra fields first: a log with missing newlines can exceed the CSV parser's column limit.
        truncated_line = substring_index("line", ",", len(RUN_FIELDS))
        parsed_df = lines_df.withColumn(
            "fields", from_csv(truncated_line, RUN_SCHEMA, {"quote": _NO_QUOTE})
        )
        typed_df = parse_numbers(
            parsed_df.select("rig_id", "file_path", "fields.*"),
            {field: field for field in RUN_FIELDS},
        )
        return with_reading_time(typed_df).selectExpr(*READING_COLUMNS)


def open_run_folder(spark: SparkSession, path: str, default_rig: int = 0) -> RunFolder:
    """Open the ``*.csv`` files in a folder, searching recursively.

    ``file_path`` is relative to the folder. Files under a folder named ``rig-<id>`` belong to that
    rig, and all others to ``default_rig``.
    """
    prefix_pattern = f"^.*?{re.escape(filesystem.absolute_path(spark, path))}/"

    def tag_source(df: DataFrame) -> DataFrame:
        location = expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
        rig_id = regexp_extract("file_path", _RIG_FOLDER_PATTERN, 1).try_cast("bigint")
        with_path_df = df.withColumn(
            "file_path", regexp_replace(location, prefix_pattern, "")
        )
        return with_path_df.withColumn("rig_id", coalesce(rig_id, lit(default_rig)))

    return RunFolder(
        spark,
        path,
        "",
        {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
        | _NO_FILE_AGE_LIMIT_OPTIONS,
        tag_source,
    )


def unpack_log_lines(lines: DataFrame, output: Output) -> RunFolder:
    """Write a table of log lines as one file per run, preserving line content and order.

    A logged path may be too long, hidden or unsafe to use on disk. Each file is therefore written to a
    folder named by a hash, and a manifest maps the hashes back to rig and path.
    """
    return _open_unpacked_folder(output, _write_runs(lines, output))


def unpack_new_runs(lines: DataFrame, output: Output) -> RunFolder:
    """Incrementally unpack log lines, appending runs not yet in the folder as a new ``delivery`` partition.

    A delivery is committed once its manifest is complete. An interrupted delivery is rewritten.
    """
    spark, manifest_paths = output.spark, []
    while filesystem.is_write_complete(
        spark, path := output.path(f"run_manifest/delivery={len(manifest_paths)}")
    ):
        manifest_paths.append(path)
    if manifest_paths:
        manifest_df = spark.read.parquet(*manifest_paths)
        lines = (
            join_summary(lines, manifest_df, ["rig_id", "file_path"], "left")
            .filter("run IS NULL")
            .drop("run")
        )
    if not manifest_paths or not lines.isEmpty():
        _write_runs(lines, output, f"/delivery={len(manifest_paths)}")
        manifest_paths.append(path)
    return _open_unpacked_folder(
        output, spark.read.parquet(*manifest_paths), ", delivery int"
    )


def unpack_text(lines: DataFrame, output: Output) -> DataFrame:
    """Round-trip log lines through plain text without a shuffle. Line order and source files are not preserved."""
    is_first_line = (
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    output.writer("log_text", lines.select(_escape_leading_bom(is_first_line))).save(
        format="text", maxRecordsPerFile=0
    )
    return output.spark.read.text(output.path("log_text"), lineSep="\n").toDF(
        "line_text"
    )


def _escape_leading_bom(is_first_line: str) -> Column:
    """Prepend an extra byte order mark if a file's first line starts with one, since readers strip the first."""
    needs_escape = expr(is_first_line) & col("line_text").startswith(_BYTE_ORDER_MARK)
    return concat(
        when(needs_escape, _BYTE_ORDER_MARK).otherwise(""), "line_text"
    ).alias("line_text")


def _write_runs(lines: DataFrame, output: Output, subfolder: str = "") -> DataFrame:
    """Write the run files, then write and return their manifest."""
    runs_df = lines.selectExpr(_RUN_HASH_EXPR, "line_no", "line_text").repartition(
        task_count(output.spark), "run"
    )
    escaped_df = runs_df.select(
        "run",
        "line_no",
        _escape_leading_bom(f"row_number() {over(['run'], 'line_no')} = 1"),
    )
    sorted_df = escaped_df.sortWithinPartitions("run", "line_no").drop("line_no")
    table_name = f"run_files{subfolder}"
    sink = text_sink(output, table_name, partition_by="run")
    # When falling back to Spark's writer, keep the sort order visible to it or it will sort the lines again.
    write_df = (
        sorted_df if sink is iter else sorted_df.mapInArrow(sink, sorted_df.schema)
    )
    output.writer(table_name, write_df).partitionBy("run").save(
        format="text", maxRecordsPerFile=0
    )
    manifest_df = (
        lines.select("rig_id", "file_path").distinct().selectExpr("*", _RUN_HASH_EXPR)
    )
    return output.save(f"run_manifest{subfolder}", manifest_df)


def _open_unpacked_folder(
    output: Output, manifest_df: DataFrame, outer_partition_ddl: str = ""
) -> RunFolder:
    def tag_source(df: DataFrame) -> DataFrame:
        return join_summary(df, manifest_df, ["run"])

    options = {"lineSep": "\n"} | _NO_FILE_AGE_LIMIT_OPTIONS
    return RunFolder(
        output.spark,
        output.path("run_files"),
        f"{outer_partition_ddl}, run string",
        options,
        tag_source,
    )
