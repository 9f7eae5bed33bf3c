"""Model stage: trees against an exhaustive search, a planted signal, save/load parity, folds, codes and
the CSV round trip, on rows built here (made up for the tests)."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.ml import booster as B
from panelspark.ml import valuation as V
from panelspark.ml.prepare import LabelCodes, UnseenCategory


def test_leaf_value_shrinks_and_zeroes():
    p = B.BoostParams()
    assert B.leaf_value(0.05, 10, p) == 0.0
    assert B.leaf_value(-0.05, 10, p) == 0.0
    assert B.leaf_value(1.1, 8, p) == pytest.approx(0.3 * 1.0 / 10)
    assert B.leaf_value(-1.1, 8, p) == pytest.approx(-0.3 * 1.0 / 10)


def _score(total, n, p):
    return max(abs(total) - p.alpha, 0) ** 2 / (n + p.lam)


def _tree(rows, p, depth):
    """The value of each row's leaf, by trying every split. ``rows``: (number, feature values, residual)."""
    total, best = sum(r for *_, r in rows), (B.MIN_GAIN, None)
    for f in range(len(rows[0][1])) if depth else ():
        present = sorted({x[f] for _, x, _ in rows if x[f] is not None})
        for at in [*present[1:], math.inf]:
            for missing_left in (False, True):
                left = [r for r in rows if (missing_left if r[1][f] is None else r[1][f] < at)]
                if 0 < len(left) < len(rows):
                    part = sum(r for *_, r in left)
                    gain = _score(part, len(left), p) + _score(total - part, len(rows) - len(left), p) - _score(total, len(rows), p)
                    if gain > best[0] + 1e-12:
                        best = gain, left
    if best[1] is None:
        return {i: B.leaf_value(total, len(rows), p) for i, *_ in rows}
    inside = {i for i, *_ in best[1]}
    return _tree(best[1], p, depth - 1) | _tree([r for r in rows if r[0] not in inside], p, depth - 1)


def test_trees_equal_an_exhaustive_search(spark, monkeypatch):
    draw = random.Random(5)
    x = [[round(draw.uniform(0, 9), 1) if draw.random() > 0.3 else None for _ in range(4)] + [None, 1.0] for _ in range(60)]
    y = [(v[0] or 12) * 0.3 + (v[1] or 0) ** 2 / 20 + draw.gauss(0, 0.3) for v in x]
    p = B.BoostParams(rounds=3, depth=3)
    rows = [(v, t, [i % 3 != 0, True, False], [i % 3 == 0, False, False]) for i, (v, t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "features array<double>, label double, trains array<boolean>, tests array<boolean>").repartition(3)
    grown, edges = B.grow(df, 6, p)
    values = np.array(x, float)
    for m, learned in enumerate(([i for i in range(60) if i % 3], range(60))):
        base = sum(y[i] for i in learned) / len(learned)
        estimate = {i: base for i in learned}
        for _ in range(p.rounds):
            added = _tree([(i, x[i], y[i] - estimate[i]) for i in learned], p, p.depth)
            estimate = {i: estimate[i] + added[i] for i in learned}
        found = B.Model.of(grown, edges, m).estimate(values)
        assert all(found[i] == pytest.approx(estimate[i], abs=1e-9) for i in learned)
        squares = sum((y[i] - estimate[i]) ** 2 for i in learned)
        assert (m, 3, True, len(learned), pytest.approx(squares)) in grown.errors
    assert set(B.Model.of(grown, edges, 2).estimate(values)) == {0.0}  # learned from nothing
    monkeypatch.setattr(B, "FEW", 0)  # sums are exchanged instead of rows
    monkeypatch.setattr(B, "ROOM", 50)
    other, _ = B.grow(df.repartition(5), 6, p)
    assert all((getattr(a, name) == getattr(b, name)).all() for a, b in zip(grown.rounds, other.rounds) for name in ("feature", "upto", "missing_left", "value"))


def test_a_task_adds_up_all_its_rows_before_it_passes_sums_on():
    offsets, bounds = np.array([0, 2, 5]), np.array([0, 2, 5])
    side = np.array([[True], [True], [False]])
    # Rows 0 and 2 are in the first feature's last bin, row 1 in the second feature's first.
    block = B.Block(np.array([1.0, 2.0, 4.0]), side, ~side, np.zeros((3, 1)), np.array([0, 2, 1], np.uint16), np.array([0, 0, 2, 3, 3, 3]))
    trees = B.Trees.empty(1, 1)
    level = B.Level(trees, np.array([[0, -1, -1]]), offsets, bounds, np.ones(1), True, B.BoostParams())
    found = list(level.sums([block] * 3))
    assert [(chunk, x.node_rows.tolist(), x.node_values.tolist(), x.place.tolist(), x.rows.tolist(), x.values.tolist()) for chunk, x in found] == [
        (0, [6], [9.0], [1], [3], [3.0]), (1, [6], [9.0], [0], [3], [6.0])]
    assert found[0][1].squares[:, :, 0].tolist() == [[6, 15.0], [3, 48.0]] and not found[1][1].squares.any()


def test_only_the_smaller_side_of_a_split_is_added_up(spark, monkeypatch):
    draw = random.Random(3)
    rows = [([draw.random(), draw.random() if i % 3 else None], draw.random() * 9, [i % 4 != 0, True], [i % 4 == 0, False]) for i in range(80)]
    df = spark.createDataFrame(rows, "features array<double>, label double, trains array<boolean>, tests array<boolean>")
    summed, split = [], B.Level.split

    def seen(level, *rest):
        found = split(level, *rest)
        if level.above is not None:
            for _, (_, sums, _) in found.collect()[:1]:
                pairs = sums.node_rows.reshape(-1, 2)
                own = pairs[np.arange(len(pairs)), level.above[:, 1]]
                summed.append((own <= pairs.min(1)).all() and len(own) == (level.nodes >= 0).sum())
        return found

    monkeypatch.setattr(B.Level, "split", seen)
    B.grow(df, 2, B.BoostParams(rounds=2, depth=3))
    assert summed == [True] * 4


def _planted(spark, n=320, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x1 = rnd.uniform(-1, 1)
        x2 = rnd.uniform(-1, 1) if rnd.random() > 0.3 else None  # often missing
        x3 = rnd.uniform(-1, 1)
        y = 0.05 + 0.03 * x1 + (0.02 if x2 is None else 0.01 * x2) + rnd.gauss(0, 0.002)
        rows.append((f"p{i}", 2015 + i % 9, y, x1, x2, x3, i % 4 == 0))
    return spark.createDataFrame(
        rows, "player string, year_signed int, apy_cap_pct double, x1 double, x2 double, x3 double, holdout boolean"
    )


def test_planted_signal_beats_the_mean_and_reloads(spark, tmp_path):
    table = _planted(spark)
    params = B.BoostParams(rounds=25)
    fitted, in_sample = V.fit(spark, table, params, folder=str(tmp_path / "model"))
    train = {r["player"]: r for r in in_sample.collect()}
    labels = [r["apy_cap_pct"] for r in train.values()]
    mean = sum(labels) / len(labels)
    var = sum((y - mean) ** 2 for y in labels) / len(labels)
    mse_in = sum((r["apy_cap_pct"] - r["prediction"]) ** 2 for r in train.values()) / len(labels)
    assert mse_in < var

    held = table.where(F.col("holdout"))
    scored = V.estimates(fitted, held).collect()
    assert all(r["estimated_apy_cap_pct"] is not None for r in scored)
    mse = sum((r["apy_cap_pct"] - r["estimated_apy_cap_pct"]) ** 2 for r in scored) / len(scored)
    base = sum((r["apy_cap_pct"] - mean) ** 2 for r in scored) / len(scored)
    assert mse < base

    reloaded = V.load(spark, fitted.folder)
    again = {r["player"]: r["prediction"] for r in reloaded.score(table.where(~F.col("holdout")), ["player"]).collect()}
    assert all(again[k] == pytest.approx(v["prediction"], abs=1e-12) for k, v in train.items())
    # Alone versus in a batch: the same estimate.
    one = scored[0]
    alone = reloaded.score(held.where(F.col("player") == one["player"]), ["player"]).first()["prediction"]
    assert alone == pytest.approx(one["estimated_apy_cap_pct"], abs=1e-12)

    parts = fitted.explain(held, ["player"]).toPandas()
    sums = parts.groupby("player").contribution.sum() + parts.base[0]
    assert all(sums[r["player"]] == pytest.approx(r["estimated_apy_cap_pct"], abs=1e-9) for r in scored)
    assert parts.base[0] == pytest.approx(sum(r["prediction"] for r in train.values()) / len(train))

    importance = V.split_importance(spark, fitted).collect()
    assert len({r["feature"] for r in importance}) == len(importance)
    assert all(r["splits"] >= 1 for r in importance)


def test_cross_validation_curve_laws(spark, tmp_path):
    table = _planted(spark, n=200)
    errors = V.cross_validate(spark, table, B.BoostParams(rounds=10), folds=4, folder=str(tmp_path / "cv"))
    curve = sorted(V.cv_curve(errors).collect(), key=lambda r: r["round"])
    assert [r["round"] for r in curve] == list(range(1, 11))
    train = [r["train_rmse_mean"] for r in curve]
    assert all(b <= a + 1e-12 for a, b in zip(train, train[1:]))
    assert all(r[c] >= 0 for r in curve for c in ("train_rmse_mean", "train_rmse_std", "test_rmse_mean", "test_rmse_std"))
    rows = errors.where(~F.col("is_train")).groupBy("round").agg(F.sum("rows").alias("n")).collect()
    assert {r["n"] for r in rows} == {150}  # the test folds cover every training row once


def test_later_labels_change_no_earlier_estimate(spark, tmp_path):
    table = _planted(spark, n=150).withColumn("missing", F.lit(None).cast("double"))
    params = B.BoostParams(rounds=6, depth=3)
    one = {r["player"]: r for r in V.backtest(spark, table, params, folder=str(tmp_path / "a")).collect()}
    changed = table.withColumn("apy_cap_pct", F.when(F.col("year_signed") >= 2019, F.rand(1) * 1000).otherwise(F.col("apy_cap_pct")))
    other = {r["player"]: r for r in V.backtest(spark, changed, params, folder=str(tmp_path / "b")).collect()}
    assert len(one) == len(other) == table.where("year_signed > 2015").count()
    assert all(other[k]["estimate"] == r["estimate"] for k, r in one.items() if r["year_signed"] <= 2019)
    assert all(r["train_rows"] == sum((2015 + i % 9) < r["year_signed"] for i in range(150)) for r in one.values())
    assert V.backtest(spark, table.where("year_signed = 2015"), params, folder=str(tmp_path / "c")).count() == 0


def test_cv_summary_example(spark):
    curve = spark.createDataFrame([(1, 3.0, 0.1), (2, 1.0, 0.5), (3, 2.0, 0.3)], "round int, test_rmse_mean double, test_rmse_std double")
    row = V.cv_summary(curve).first()
    assert (row["min_test_rmse_mean"], row["min_test_rmse_std"], row["best_round"], row["best_round_std"]) == (1.0, 0.1, 2, 0.5)
    assert row["min_test_rmse_mean_millions"] == pytest.approx(255.4)


def test_folds_are_disjoint_and_cover(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("player"), F.lit(2020).alias("year_signed"))
    folds = df.select(V.fold_of(["player", "year_signed"], 10, 42).alias("f")).groupBy("f").count().collect()
    assert sorted(r["f"] for r in folds) == list(range(10))
    assert sum(r["count"] for r in folds) == 2000
    assert min(r["count"] for r in folds) > 120


def test_label_codes_sorted_and_strict(spark):
    df = spark.createDataFrame([("WR",), ("RB",), ("QB",), (None,), ("RB",)], "position string")
    codes = LabelCodes.fit(df, "position")
    got = {r["position"]: r["code"] for r in codes.transform(df).collect()}
    assert got == {"QB": 0, "RB": 1, "WR": 2, None: None}
    with pytest.raises(UnseenCategory):
        codes.transform(spark.createDataFrame([("TE",)], "position string"))
