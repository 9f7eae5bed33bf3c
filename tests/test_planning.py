"""Wide tables are planned without a column object for each of their columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelspark.ml.prepare import raw_array
from panelspark.operators.lags import lag_feature_table
from panelspark.operators.panel import LAG_MEASURES


@pytest.fixture
def made(monkeypatch):
    """Names of the columns that were made as objects."""
    names, col = [], F.col
    monkeypatch.setattr(F, "col", lambda name: (names.append(name), col(name))[1])
    return names


def test_lags_are_planned_as_text(spark, made):
    kinds = "player string, year_signed int, apy_cap_pct double, otc_id long, position string, team string, years long, apy long, draft_year int, draft_overall int"
    contracts = spark.createDataFrame([("A", 2020, 0.1, 1, "RB", "T", 1, 1, 2016, 7)], kinds)
    panel = spark.range(1).selectExpr("'A' AS player", "1L AS player_id", "2018 AS season", *[f"{i} AS `{m}`" for i, m in enumerate(LAG_MEASURES)])
    counts = []
    for lags in ([1, 2], list(range(1, 13))):
        made.clear()
        table = lag_feature_table(contracts, panel, ["A"], lags)
        counts.append(len(made))
    assert counts[0] == counts[1]
    row = table.first()
    assert row["holdout"] and row["lag1_attempts"] is None and row["lag2_attempts"] == LAG_MEASURES.index("attempts")


def test_features_are_read_as_text(spark, made):
    rows = spark.createDataFrame([(1, 2.5, None)], "a int, `b.c` double, `d``e` long")
    found = rows.select(raw_array(rows, ["b.c", "absent", "a", "d`e"]).alias("x")).first()["x"]
    assert found == [2.5, None, 1.0, None] and not made
