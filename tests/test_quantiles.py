"""Exact quantiles against NumPy's, on values made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercado.functions.quantiles import exact_quantiles


@pytest.mark.parametrize("values", [[3.5], [1.0, 2.0], [7.0] * 50 + [1.0, 9.0, -2.5], [i * 37 % 101 / 4 for i in range(400)]])
def test_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "v double")
    found = exact_quantiles(df, F.col("v"), {"q1": 0.25, "q3": 0.75}).first()
    assert tuple(found) == pytest.approx(tuple(np.quantile(values, [0.25, 0.75])))


def test_no_values_have_no_quantiles(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, F.col("v"), {"q1": 0.25}).first().q1 is None
