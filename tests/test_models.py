"""Laws of the models with categories, of the settings' comparison and of projected seasons. Small rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from panelspark.ml import booster as B
from panelspark.ml import valuation as V

FEW = B.BoostParams(rounds=4)


def made(spark):
    """Labels that depend on the role alone."""
    roles = {"a": 0.1, "B": 0.9, None: 0.5}
    rows = [(f"p{i}", role, value, i % 7 == 0) for i in range(60) for role, value in roles.items()]
    return spark.createDataFrame(rows, "player string, role string, apy_cap_pct double, holdout boolean")


def test_codes_are_kept_with_the_model(spark, tmp_path):
    table = made(spark)
    V.fit(spark, table, folder=str(tmp_path / "m"), keys=["player"], categories=["role"])
    saved = V.load(spark, str(tmp_path / "m"))
    rows = saved.score(table.where("holdout"), ["role", "role_code", "apy_cap_pct"]).collect()
    assert {(r.role, r.role_code) for r in rows} == {("B", 0), ("a", 1), (None, None)}
    assert all(abs(r.prediction - r.apy_cap_pct) < 0.1 for r in rows)
    with pytest.raises(Exception, match="unseen value 'new' in column role"):
        saved.score(table.withColumn("role", F.lit("new")), ["role"]).collect()
