"""Edge cases of the building blocks, on small rows built here (names and numbers are made up)."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.functions.codes import DEFENSE_CODES, SCHEDULE_CODES, recode
from panelspark.functions.labels import cap_millions, is_valid_label
from panelspark.functions.stats import weighted_mean
from panelspark.operators.history import prior_seasons
from panelspark.operators.lags import lag_feature_table, lag_name
from panelspark.operators.quantiles import exact_quantiles
from panelspark.operators.snapshots import current_rows, season_col

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1)


def test_weighted_mean_missing_values_and_weights(spark):
    rows = [
        ("a", 80.0, 10), ("a", 60.0, 30), ("a", None, 50), ("a", float("nan"), 70), ("a", 99.0, 0),
        ("b", 70.0, None),  # a present value without a weight makes the rating undefined
        ("c", 50.0, 0),  # only zero weight
        ("d", None, 5),  # no present value
    ]
    df = spark.createDataFrame(rows, "g string, x double, w int")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(weighted_mean("x", "w").alias("m")).collect()}
    assert got["a"] == pytest.approx((80 * 10 + 60 * 30) / 40)
    assert got["b"] is None and got["c"] is None and got["d"] is None


def test_exact_quantile_interpolates_and_ignores_missing(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    row = exact_quantiles(df, "x", [0.5, 0.25, 1.0]).first()
    assert (row["n"], row["q_0"], row["q_1"], row["q_2"]) == (4, 2.5, 1.75, 4.0)


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_match_linear_definition(spark, seed):
    rnd = random.Random(seed)
    rows = [(g, float(rnd.choice([rnd.gauss(0, 1), 0.5, -2.0]))) for g in ("p", "q") for _ in range(500 if g == "p" else 7)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.1, 0.5, 0.9]
    got = {r["g"]: r for r in exact_quantiles(df, "x", probs, ["g"]).collect()}
    for g in ("p", "q"):
        values = np.array([x for k, x in rows if k == g])
        for i, p in enumerate(probs):
            assert got[g][f"q_{i}"] == pytest.approx(float(np.percentile(values, p * 100)), abs=1e-12)


def test_season_from_file_name(spark):
    names = [
        "rushing_summary.csv", "rushing_summary (3).csv", "rushing_summary (10).csv",
        "rushing_summary (11).csv", "rushing_summary (0).csv", "Rushing_summary.csv",
        "rushing_summary%20(1).csv", "rushing_summary(2).csv", None,
    ]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = [r[0] for r in df.select(season_col("f", "rushing_summary")).collect()]
    assert got == [2023, 2020, 2013, None, None, None, None, None, None]


def _export(player_id, name, file, pulled, attempts):
    return (name, player_id, "HB", "KC", file, pulled, attempts)


EXPORT_SCHEMA = "player string, player_id bigint, position string, team_name string, source_file string, pulled_at timestamp, attempts int"


def test_current_rows_latest_export_and_repeats(spark):
    rows = [
        _export(1, "Ann Bee", "x.csv", T0, 100),
        _export(1, "Ann Bee", "x.csv", T1, 120),  # restated later: replaces the first
        _export(1, "Ann Bee", "x.csv", T1, 120),  # exact repeat: counts once
        _export(2, "Cy Dee", "x (1).csv", T0, 50),
        _export(2, "Cy Dee", "x (1).csv", T0, 55),  # distinct row tying on the latest export: kept
        _export(3, "Ed Fay", "y.csv", T0, 10),  # unreadable file name for stem x
        _export(None, "No Id", "x.csv", T0, 10),
    ]
    df = spark.createDataFrame(rows, EXPORT_SCHEMA)
    got = sorted((r["player_id"], r["season"], r["attempts"]) for r in current_rows(df, "x").collect())
    assert got == [(1, 2023, 120), (2, 2022, 50), (2, 2022, 55)]


def test_history_is_strictly_before_signing(spark):
    contracts = spark.createDataFrame([("Ann Bee", 2020), ("Ann Bee", 2018)], "player string, year_signed int")
    panel = spark.createDataFrame([("Ann Bee", s, s * 1.0) for s in range(2015, 2022)], "player string, season int, attempts double")
    got = sorted((r["year_signed"], r["season"], r["offset"]) for r in prior_seasons(contracts, panel).collect())
    assert all(season < year for year, season, _ in got)
    assert [o for y, _, o in got if y == 2018] == [-3, -2, -1]


def _panel_rows(spark, bump_after=None):
    from panelspark.operators.panel import LAG_MEASURES

    rows = []
    for season in (2016, 2017, 2019, 2020):  # 2018 skipped: its lag stays empty
        values = {m: float(season - 2000) for m in LAG_MEASURES}
        if bump_after is not None and season >= bump_after:
            values = {m: v + 1000 for m, v in values.items()}
        rows.append({"player": "Ann Bee", "player_id": 1, "season": season, **values})
    return spark.createDataFrame(rows)


def test_lag_table_gaps_and_no_leakage(spark):
    contracts = spark.createDataFrame(
        [("Ann Bee", 2020, 0.05, 2015, 30, "RB", 10, "NYG", 4, 1.0)],
        "player string, year_signed int, apy_cap_pct double, draft_year int, draft_overall int, "
        "position string, otc_id bigint, team string, years int, apy double",
    )
    table = lag_feature_table(contracts, _panel_rows(spark), [])
    row = table.first()
    assert row["lag1_attempts"] == 19.0 and row["lag2_attempts"] is None and row["lag3_attempts"] == 17.0
    changed = lag_feature_table(contracts, _panel_rows(spark, bump_after=2020), []).first()
    assert changed.asDict() == row.asDict()


def test_no_aggregate_of_the_lag_table_holds_wide_rows(spark):
    contracts = spark.createDataFrame(
        [("Ann Bee", 2020, 0.05, 2015, 30, "RB", 10, "NYG", 4, 1.0), ("Ann Bee", 2016, 0.01, 2015, 30, "RB", 10, "NYG", 4, 1.0)],
        "player string, year_signed int, apy_cap_pct double, draft_year int, draft_overall int, "
        "position string, otc_id bigint, team string, years int, apy double",
    )
    table = lag_feature_table(contracts, _panel_rows(spark), ["Ann Bee"])
    nodes, widths = [table._jdf.queryExecution().optimizedPlan()], []
    while nodes:
        node = nodes.pop()
        widths += [node.output().size()] if node.nodeName() == "Aggregate" else []
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    assert widths and max(widths) < 10
    rows = table.collect()  # the contract of 2016 has no earlier season
    assert [(r["year_signed"], r["holdout"], r[lag_name(4, "yards")]) for r in rows] == [(2020, True, 16.0)]


def test_label_validity_and_money(spark):
    labels = [(0.05, 2023), (0.05, 2022), (None, 2022), (float("nan"), 2022), (float("inf"), 2022), (3.5e38, 2022), (3.3e38, 2022)]
    df = spark.createDataFrame(labels, "y double, year int")
    got = df.select(is_valid_label("y").alias("ok"), cap_millions("y", "year").alias("m")).collect()
    assert [r["ok"] for r in got] == [True, True, False, False, False, False, True]
    assert got[0]["m"] == pytest.approx(0.05 * 208.2) and got[1]["m"] == pytest.approx(0.05 * 255.4)


def test_recode_maps_only_listed_codes(spark):
    df = spark.createDataFrame([("SD",), ("STL",), ("SL",), ("KC",), (None,), ("sd",)], "t string")
    got = [r[0] for r in recode(df, DEFENSE_CODES, ["t"]).collect()]
    assert got == ["LAC", "LA", "SL", "KC", None, "sd"]
    got = [r[0] for r in recode(df, SCHEDULE_CODES, ["t"]).collect()]
    assert got[:2] == ["LAC", "LA"]


def test_repartitioning_changes_no_rating(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("ABC"), rnd.random() * 100, rnd.randint(0, 9)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, x double, w int")

    def rated(d):
        return sorted((r["g"], round(r["m"], 9)) for r in d.groupBy("g").agg(weighted_mean("x", "w").alias("m")).collect())

    assert rated(df) == rated(df.repartition(7, "x")) == rated(df.coalesce(1))
    assert not any(math.isnan(m) for _, m in rated(df))
