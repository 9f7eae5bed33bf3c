"""Properties: the exact quantile equals the linear-interpolation definition on any input, and
the wide lag table is a lossless pivot of the long pre-signing history."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelspark.operators.lags import DEFAULT_LAGS, lag_name, long_history
from panelspark.operators.panel import LAG_MEASURES
from panelspark.operators.quantiles import exact_quantiles
from panelspark.plans.common import Inputs

values = st.lists(
    st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(xs=values, p=st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.9, 1.0]))
def test_exact_quantile_definition(spark, xs, p):
    df = spark.createDataFrame([(x,) for x in xs], "x double").repartition(3)
    row = exact_quantiles(df, "x", [p]).first()
    assert row["n"] == len(xs)
    assert row["q_0"] == pytest.approx(float(np.percentile(np.array(xs), p * 100)), rel=1e-12, abs=1e-9)


def test_quartiles_of_large_and_small_groups(spark):
    big, small = [float(i * i % 20011) for i in range(20000)], [3.0, 1.0, 1.0]
    rows = [("big", x) for x in big] + [("small", x) for x in small] + [("none", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, x double"), "x", [0.25, 0.5, 0.75], ["g"]).collect()
    assert {r["g"]: (r["n"], r["q_0"], r["q_1"], r["q_2"]) for r in found} == {
        "big": (20000, *np.percentile(big, [25, 50, 75])), "small": (3, 1.0, 1.0, 2.0),
    }


def test_lag_table_round_trips_to_long_history(spark):
    tables = os.path.join(os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"), "sf0.01")
    inputs = Inputs(spark, tables)
    wide = inputs.lag_table([])
    cells = F.array(*[
        F.struct(F.lit(k).alias("lag"), F.lit(m).alias("measure"), F.col(lag_name(k, m)).alias("value"))
        for k in DEFAULT_LAGS for m in LAG_MEASURES
    ])
    unpivoted = wide.select("player", "year_signed", F.inline(cells)).where(F.col("value").isNotNull())
    long = long_history(inputs.cohort, inputs.panel).where(F.col("value").isNotNull()).select(
        "player", "year_signed", (-F.col("offset")).cast("int").alias("lag"), "measure", "value"
    )
    assert unpivoted.count() == long.count() > 0
    assert unpivoted.exceptAll(long).count() == 0
