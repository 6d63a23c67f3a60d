"""Test the distributed diagnostics against reference implementations and on synthetic signals."""

import numpy as np
import pandas as pd
import pytest
from rigsight.plans import probes
from rigsight.plans.probes_sql import INTERPOLATE_SERIES_SQL
from tests.compare import to_pandas


def make_gapless_df(spark, series_by_key: dict):
    pdfs = (
        pd.DataFrame(
            {
                "key": key,
                "step_no": range(len(x)),
                "n_steps": len(x),
                "observed": x,
                "first_value": x[0],
            }
        )
        for key, x in series_by_key.items()
    )
    return spark.createDataFrame(pd.concat(pdfs))


@pytest.mark.parametrize("job", [*probes.JOBS])
def test_empty_input_returns_no_rows(spark, empty_fleet, job):
    assert job(spark, empty_fleet).collect() == []
