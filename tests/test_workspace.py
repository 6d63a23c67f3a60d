import time

import pytest

from rigsight.workspace import in_background, copy_to_new_session, session_defaults
from tests.compare import assert_same_rows


def test_background_job_is_cancelled_when_with_block_raises(spark):
    def run_slow_job_after_delay() -> None:
        time.sleep(0.5)
        spark.range(600, numPartitions=1).selectExpr(
            "reflect('java.lang.Thread', 'sleep', 100L)"
        ).collect()

    with pytest.raises(RuntimeError, match="stopped on purpose"), in_background(
        spark, run_slow_job_after_delay
    ) as future:
        raise RuntimeError("stopped on purpose")
    assert "cancelled" in str(future.exception(timeout=0))
    assert spark.range(3).count() == 3


def test_background_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), in_background(spark, lambda: 1 / 0):
        pass


def test_new_session_gets_isolated_copy_of_conf(spark):
    df = spark.range(5).selectExpr("id % 2 AS repeated", "nullif(id, 3) AS holed")
    conf_key = "spark.sql.maxMetadataStringLength"
    with session_defaults(spark, {conf_key: "321"}):
        copied_df = copy_to_new_session(df)
    assert (
        copied_df.sparkSession.conf.get(conf_key),
        spark.conf.get(conf_key, None),
    ) == ("321", None)
    assert_same_rows(copied_df, df)
