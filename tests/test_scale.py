"""Test the physical plan properties that jobs need to scale to a large, skewed fleet."""

import contextlib
import io
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from rigsight.operators import groups
from rigsight.operators.gaps import interpolate
from rigsight.operators.groups import join_summary, summarize
from rigsight.operators.neighbours import lag, with_window_columns
from rigsight.operators.ordering import number_rows, step_block
from rigsight.plans import probes, scorecards
from rigsight.sources import filesystem
from rigsight.workspace import Scratch, get_shared_folder, store
from tests.compare import assert_same_rows


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_task_share(df: DataFrame) -> float:
    partition_ids = (
        df.select("*", spark_partition_id().alias("task")).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture
def all_plans(spark, small_fleet, monkeypatch):
    """Provide a function that runs a job and returns the query plans of its result, checkpoints and writes."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_query_plan(df)) or original_write(df)),
    )
    return lambda job: get_query_plan(job(spark, small_fleet)) + "".join(plans)


@pytest.fixture
def one_hot_key(spark):
    """Yield a single-key DataFrame with AQE partition coalescing and automatic broadcast joins disabled."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for conf_key, value in settings.items():
        spark.conf.set(conf_key, value)
    columns = [
        "id div 1000000 AS key",
        "id AS step_no",
        "200000L AS n_steps",
        "sin(id) AS x",
    ]
    yield spark.range(200_000).selectExpr(*columns)
    for conf_key in settings:
        spark.conf.unset(conf_key)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: number_rows(df, ["key"], "step_no", step_block()),
        lambda df: with_window_columns(df, ["key"], {"previous": lag("x")}),
        lambda df: interpolate(df, ["key"], "x"),
        lambda df: join_summary(df, summarize(df, ["key"], top="max(x)"), ["key"]),
    ],
    ids=["numbering", "neighbours", "interpolation", "join with a large summary"],
)
def test_hot_key_is_spread_across_partitions(one_hot_key, monkeypatch, operator):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(groups, "HOT_GROUP_ROWS", 4000)
    assert largest_task_share(operator(one_hot_key)) < 0.3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_summary_is_broadcast_only_below_size_threshold(spark, monkeypatch, how):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id % 50) AS key", "id")
    summary_df = summarize(df.where("key < 40"), ["key"], n="count(*)")
    broadcast_join_df = join_summary(df, summary_df, ["key"], how)
    monkeypatch.setattr(groups, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(groups, "HOT_GROUP_ROWS", 100)
    skew_join_df = join_summary(df, summary_df, ["key"], how)
    assert "SortMergeJoin" not in get_query_plan(
        broadcast_join_df
    ) and "SortMergeJoin" in get_query_plan(skew_join_df)
    assert_same_rows(skew_join_df, broadcast_join_df)


@pytest.mark.parametrize(
    "job",
    [*scorecards.JOBS, probes.interpolate_series],
)
def test_relational_jobs_avoid_python_udfs_and_cross_joins(all_plans, job):
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop", all_plans(job)
    )


def test_sensor_filter_is_pushed_down_to_scan(spark, small_fleet):
    plan = get_query_plan(scorecards.forecast_trace(spark, small_fleet))
    assert re.search(r"PushedFilters:.*EqualTo\(sensor_id,R10\)", plan)


def test_scratch_deletes_only_its_own_files_on_exit(spark):
    with Scratch(spark) as scratch:
        temp_df = scratch.store(spark.range(5))
        temp_files = temp_df.inputFiles()
        stored_df = store(temp_df)
    assert (
        not any(filesystem.exists(spark, file) for file in temp_files)
        and stored_df.count() == 5
    )


def test_local_mode_sets_default_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    ] == checkpoint_dirs


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    "nested",
    ["array(text)", "struct(id, array(struct(text)) AS items)", "map(id, array(text))"],
)
def test_summary_size_includes_nested_values(spark, monkeypatch, nested):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", 5000)
    df = spark.range(3, numPartitions=1)
    for length, expect_broadcast in ((10, True), (2000, False)):
        summary_df = df.selectExpr("id", f"repeat('x', {length}) AS text").selectExpr(
            "id", f"{nested} AS `held in`"
        )
        plan = (
            join_summary(df, summary_df, ["id"])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert ("BroadcastHashJoin" in plan) == expect_broadcast
