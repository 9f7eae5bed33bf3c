"""Fit, validate, apply and explain the contract valuation model on the wide lag-feature table.

Steps, all on Spark:

1. training rows: not held out, with a usable label;
2. preparation: per-feature mean and population deviation of the training rows (``Scaling``); missing
   cells stay missing;
3. model: boosted trees with penalised leaves (``booster``), saved under the run folder as a table of
   nodes beside the preparation;
4. scoring: the same preparation and model applied to any rows, aligned by column name.

The folds of a cross-validation, and the years of a backtest, are models that grow together with the final
one over the same rows. The encoded training rows are written once as Parquet under the run folder and read
back, so a lost executor recomputes from the file, not from the raw exports.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.labels import cap_millions
from panelspark.ml import booster as B
from panelspark.ml.prepare import LABEL, NON_FEATURES, Scaling, category_values, code_name, feature_columns, float32, training_rows, with_codes
from panelspark.session import output_root, run_id

CV_FOLDS = 10


@dataclass
class Preparation:
    """Training feature order, scaling and category codes; encodes any rows the same way."""

    scaling: Scaling
    categories: dict[str, list[str]] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return self.scaling.features

    def encode(self, df: DataFrame, keep: list[str], output: str = "features") -> DataFrame:
        """``keep`` columns plus an array of scaled single-precision features, null where missing.

        ``keep`` may name the code of a category (``<column>_code``).
        """
        df = with_codes(df, self.categories)
        scaled = F.transform(self.scaling.scaled_array(df), lambda v: float32(v))
        return df.select(*[F.col(k) for k in keep if k in df.columns], scaled.alias(output))


def apply_model(encoded: DataFrame, width: int, work: Callable[[np.ndarray, pa.RecordBatch], pa.Array], output: str, kind: str) -> DataFrame:
    """``encoded`` with the column ``features`` (``width`` entries) replaced by what ``work`` makes of its matrix."""
    rest = [c for c in encoded.columns if c != "features"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = work(B.matrix(batch.column("features"), width), batch)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), found], [*rest, output])

    return encoded.mapInArrow(run, ", ".join([*(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in rest), f"`{output}` {kind}"]))


@dataclass
class FittedValuation:
    """A preparation and penalised model, saved under ``folder``."""

    prep: Preparation
    model: B.Model
    folder: str

    def score(self, df: DataFrame, keep: list[str], output: str = "prediction") -> DataFrame:
        """Rows' ``keep`` columns and the model's estimate; no state is refitted."""
        return self.score_encoded(self.prep.encode(df, keep), output)

    def score_encoded(self, encoded: DataFrame, output: str = "prediction") -> DataFrame:
        model = self.model
        return apply_model(encoded, len(self.prep.features), lambda values, _: pa.array(model.estimate(values)), output, "double")

    def explain(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """A row for each row of ``df`` and feature that any split uses: what the feature adds to the estimate.

        Columns: ``keep``, feature, contribution, base (the mean estimate of the training rows) and estimate.
        A split credits its feature with the mean of what follows on the side taken, less the mean at the split.
        """
        model, names = self.model, self.prep.features
        used = np.unique(model.feature[model.feature >= 0]).tolist()
        base = model.base + float(model.value[:, 0].sum())

        def work(values: np.ndarray, _: pa.RecordBatch) -> pa.Array:
            parts = model.contributions(values)[:, used]
            return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(used)), pa.array(parts.ravel()))

        parts = apply_model(self.prep.encode(df, keep), len(names), work, "_parts", "array<double>")
        total = F.aggregate("_parts", F.lit(base), lambda sum, part: sum + part)
        features = F.lit([names[i] for i in used]) if used else F.array().cast("array<string>")
        cells = F.arrays_zip(features.alias("feature"), F.col("_parts").alias("contribution"))
        rows = parts.select(*keep, total.alias("estimate"), F.inline(cells).alias("feature", "contribution"))
        return rows.select(*keep, "feature", "contribution", F.lit(base).alias("base"), "estimate")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare(table: DataFrame, label: str = LABEL, categories: list[str] = []) -> tuple[Preparation, DataFrame]:
    """Fit the preparation on the training rows of ``table``.

    The text columns ``categories`` become features by their codes, which cover all rows that are not held out.
    """
    codes = category_values(table.where(~F.col("holdout")) if "holdout" in table.columns else table, categories)
    train = training_rows(table, label)
    features = feature_columns(table, (*NON_FEATURES, label)) + [code_name(c) for c in categories]
    return Preparation(Scaling.fit(with_codes(train, codes), features), codes), train


def _fold_errors(spark: SparkSession, grown: B.Grown, folds: int) -> DataFrame:
    # One row per (fold, round, side): bounded by folds x rounds x 2.
    return spark.createDataFrame(
        [(m, r, train, n, B.rmse(e, n)) for m, r, train, n, e in grown.errors if m < folds],
        "fold int, round int, is_train boolean, rows bigint, rmse double",
    )


def _grow_folds(
    encoded: DataFrame, width: int, folds: int, extra: int, label: str, params: B.BoostParams, shapes: list[tuple[int, float]] | None = None
) -> tuple[B.Grown, list[np.ndarray]]:
    """A model without each of the ``folds`` (column ``fold``), and ``extra`` models that learn from all rows.

    With ``shapes`` (depth and learning rate), there are models without each fold for every one of them, in turn.
    """
    models = F.lit(list(range(folds + extra)) if shapes is None else list(range(folds)) * len(shapes))
    rows = encoded.select(
        "features", F.col(label).cast("double").alias("label"),
        F.transform(models, lambda m: F.col("fold") != m).alias("trains"), F.transform(models, lambda m: F.col("fold") == m).alias("tests"))
    return B.grow(rows, width, params, with_errors=folds > 0, shapes=shapes and [shape for shape in shapes for _ in range(folds)])


def fit_and_validate(
    spark: SparkSession,
    table: DataFrame,
    params: B.BoostParams = B.BoostParams(),
    keys: list[str] = ["player", "year_signed"],
    label: str = LABEL,
    folder: str | None = None,
    folds: int = CV_FOLDS,
    fold_keys: list[str] = ["player", "year_signed"],
    categories: list[str] = [],
) -> tuple[FittedValuation, DataFrame, DataFrame]:
    """Fit preparation and model on ``table``'s training rows, and cross-validate it in the same pass.

    Returns the fitted valuation saved under ``folder``, the training rows with their in-sample
    ``prediction``, and the folds' errors as ``cross_validate`` gives them (none for 0 folds).
    """
    folder = folder or f"{output_root(spark)}/valuation-{run_id()}"
    prep, train = prepare(table, label, categories)
    keep = [k for k in keys if k in table.columns] + [label]
    by = [k for k in fold_keys if k in table.columns] or list(table.columns)
    fold = fold_of(by, folds, params.seed) if folds else F.lit(-1)
    encoded = _stored(prep.encode(train.withColumn("fold", fold), [*keep, "fold"]), f"{folder}/training_matrix")
    grown, edges = _grow_folds(encoded, len(prep.features), folds, 1, label, params)
    fitted = FittedValuation(prep, B.Model.of(grown, edges, folds) if len(grown.base) else B.Model.of(B.Grown(np.zeros(1), [], []), edges, 0), folder)
    fitted.model.nodes(spark, prep.features).write.mode("errorifexists").parquet(f"{folder}/model")
    B.save_json(spark, json.dumps({"base": fitted.model.base, "scaling": prep.scaling.to_json(), "categories": prep.categories}), f"{folder}/preparation")
    return fitted, fitted.score_encoded(encoded.drop("fold")), _fold_errors(spark, grown, folds)


def fit(
    spark: SparkSession,
    table: DataFrame,
    params: B.BoostParams = B.BoostParams(),
    keys: list[str] = ["player", "year_signed"],
    label: str = LABEL,
    folder: str | None = None,
    categories: list[str] = [],
) -> tuple[FittedValuation, DataFrame]:
    """Fit preparation and model on ``table``'s training rows; save both under ``folder``.

    Returns the fitted valuation and the training rows with their in-sample ``prediction``.
    """
    fitted, in_sample, _ = fit_and_validate(spark, table, params, keys, label, folder, folds=0, categories=categories)
    return fitted, in_sample


def load(spark: SparkSession, folder: str) -> FittedValuation:
    """Read back a saved preparation and model; scoring with them needs no refit."""
    saved = B.load_json(spark, f"{folder}/preparation")
    prep = Preparation(Scaling.from_json(saved["scaling"]), saved["categories"])
    return FittedValuation(prep, B.Model.load(spark.read.parquet(f"{folder}/model"), prep.features, saved["base"]), folder)


def leaf_values(spark: SparkSession, fitted: FittedValuation) -> DataFrame:
    """(round, leaf, rows, value): training rows and penalised value of every leaf."""
    return spark.read.parquet(f"{fitted.folder}/model").where("feature is null").select("round", F.col("node").alias("leaf"), "rows", "value")


def estimates(fitted: FittedValuation, rows: DataFrame, keys: list[str] = ["player", "year_signed"], label: str = LABEL) -> DataFrame:
    """Estimated share and money value for ``rows`` (the holdout rows of a lag table)."""
    keep = [k for k in keys if k in rows.columns] + ([label] if label in rows.columns else [])
    scored = fitted.score(rows, keep, "estimated_apy_cap_pct")
    return scored.withColumn(
        "estimated_apy_millions", cap_millions(F.col("estimated_apy_cap_pct"), F.col("year_signed"))
    )


def fold_of(keys: list[str], k: int, seed: int) -> Column:
    """Fold number 0..k-1 from a seeded hash of the row key: stable under repartitioning."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in keys]), F.lit(k)).cast("int")


def cross_validate(
    spark: SparkSession,
    table: DataFrame,
    params: B.BoostParams = B.BoostParams(),
    folds: int = CV_FOLDS,
    fold_keys: list[str] = ["player", "year_signed"],
    label: str = LABEL,
    folder: str | None = None,
) -> DataFrame:
    """Per fold, round and side (train/test): rows and RMSE of the fold's model."""
    return compare_shapes(spark, table, [(params.depth, params.eta)], params, folds, fold_keys, label, folder).drop("depth", "eta")


def compare_shapes(
    spark: SparkSession,
    table: DataFrame,
    shapes: list[tuple[int, float]],
    params: B.BoostParams = B.BoostParams(),
    folds: int = CV_FOLDS,
    fold_keys: list[str] = ["player", "year_signed"],
    label: str = LABEL,
    folder: str | None = None,
) -> DataFrame:
    """The errors of ``cross_validate`` for trees of each of ``shapes`` (depth, learning rate), all on the same folds.

    Every fold's model of every shape grows in the same pass over the rows.
    """
    folder = folder or f"{output_root(spark)}/cv-{run_id()}"
    prep, train = prepare(table, label)
    keys = [k for k in fold_keys if k in table.columns] or list(table.columns)
    encoded = _stored(prep.encode(train.withColumn("fold", fold_of(keys, folds, params.seed)), ["fold", label]), f"{folder}/training_matrix")
    grown, _ = _grow_folds(encoded, len(prep.features), folds, 0, label, params, shapes)
    errors = _fold_errors(spark, grown, folds * len(shapes))
    at = F.floor(F.col("fold") / folds).cast("int") + 1
    depth, eta = (F.element_at(F.lit(list(values)), at) for values in zip(*shapes))
    return errors.select(depth.alias("depth"), eta.alias("eta"), (F.col("fold") % folds).alias("fold"), "round", "is_train", "rows", "rmse")


def _by_own_model(encoded: DataFrame, width: int, models: dict[int, B.Model], column: str) -> DataFrame:
    """``encoded`` with the column ``estimate``: that of the model that ``column`` names."""

    def work(values: np.ndarray, batch: pa.RecordBatch) -> pa.Array:
        own, out = batch.column(column).to_numpy(zero_copy_only=False), np.zeros(len(values))
        for name in set(own.tolist()):
            out[own == name] = models[name].estimate(values[own == name])
        return pa.array(out)

    return apply_model(encoded, width, work, "estimate", "double")


def unseen_estimates(
    spark: SparkSession,
    table: DataFrame,
    params: B.BoostParams = B.BoostParams(),
    groups: int = CV_FOLDS,
    group_keys: list[str] = ["player"],
    keys: list[str] = ["player", "year_signed"],
    label: str = LABEL,
    folder: str | None = None,
) -> DataFrame:
    """Estimate every training row with a model that saw no row of its group, and holdout rows with one that saw all.

    Rows with equal ``group_keys`` share one of the ``groups``. Columns: ``keys``, holdout, ``label`` and estimate.
    """
    folder = folder or f"{output_root(spark)}/unseen-{run_id()}"
    prep, train = prepare(table, label)
    keep = [*keys, "holdout", label, "fold"]
    learned = prep.encode(train.withColumn("fold", fold_of(group_keys, groups, params.seed)), keep)
    held = prep.encode(table.where("holdout").withColumn("fold", F.lit(groups)), keep)
    encoded = _stored(learned.unionByName(held), f"{folder}/rows")
    grown, edges = _grow_folds(encoded.where("not holdout"), len(prep.features), groups, 1, label, params)
    models = {i: B.Model.of(grown, edges, i) for i in range(len(grown.base))}
    return _by_own_model(encoded, len(prep.features), models, "fold").drop("fold")


def backtest(
    spark: SparkSession,
    table: DataFrame,
    params: B.BoostParams = B.BoostParams(),
    period: str = "year_signed",
    keys: list[str] = ["player", "year_signed"],
    label: str = LABEL,
    folder: str | None = None,
) -> DataFrame:
    """Estimate the rows of each period with a model that learned from all earlier periods only.

    Columns: ``keys``, ``label``, train_rows and estimate, for the rows with a usable label of every period but
    the first. The models grow together, one for each period. Features are not scaled here: trees split the same
    rows with and without it, and one scaling for all periods would show a model later rows.
    """
    folder = folder or f"{output_root(spark)}/backtest-{run_id()}"
    rows = training_rows(table.drop("holdout"), label)
    features = feature_columns(table)
    plain = Preparation(Scaling(features, {c: 0.0 for c in features}, {c: 1.0 for c in features}))
    encoded = _stored(plain.encode(rows, [*dict.fromkeys([*keys, label, period])]), f"{folder}/rows")
    # One row per period.
    counts = encoded.groupBy(period).count().orderBy(period).collect()
    periods, before = [r[0] for r in counts[1:]], np.cumsum([r[1] for r in counts])[:-1]
    if not periods:
        return encoded.limit(0).select(*keys, label, F.lit(0).cast("long").alias("train_rows"), F.lit(0.0).alias("estimate"))
    each = F.lit(periods)
    sides = [F.transform(each, lambda p: F.col(period) < p).alias("trains"), F.transform(each, lambda p: F.col(period) == p).alias("tests")]
    grown, edges = B.grow(encoded.select("features", F.col(label).cast("double").alias("label"), *sides), len(features), params, with_errors=False)
    models = {p: B.Model.of(grown, edges, i) for i, p in enumerate(periods)}

    estimated = _by_own_model(encoded.where(F.col(period) > counts[0][0]), len(features), models, period)
    known = F.element_at(F.lit(before.tolist()), F.array_position(each, F.col(period)).cast("int")).cast("long")
    return estimated.select(*keys, label, known.alias("train_rows"), "estimate")


def project(
    spark: SparkSession, table: DataFrame, period: str, keys: list[str], label: str, params: B.BoostParams = B.BoostParams(), folder: str | None = None
) -> DataFrame:
    """Estimate the held-out rows of each period with a model that learned from the other rows of that period only.

    The models grow together. Their bins are drawn from what the first period's model learns from, so nothing that only
    a later period knows reaches an earlier one. Columns: ``keys`` and estimate.
    """
    folder = folder or f"{output_root(spark)}/projection-{run_id()}"
    features = feature_columns(table, (*NON_FEATURES, label, period))
    plain = Preparation(Scaling(features, {c: 0.0 for c in features}, {c: 1.0 for c in features}))
    encoded = _stored(plain.encode(table, [*dict.fromkeys([*keys, label, period, "holdout"])]), f"{folder}/rows")
    # One value per period.
    periods = sorted(r[0] for r in encoded.select(period).distinct().collect())
    if not periods:
        return encoded.limit(0).select(*keys, F.lit(0.0).alias("estimate"))
    learned = encoded.where("not holdout")
    trains = F.transform(F.lit(periods), lambda p: F.col(period) == p)
    rows = learned.select("features", F.col(label).cast("double").alias("label"), trains.alias("trains"), F.transform(trains, lambda t: ~t).alias("tests"))
    grown, edges = B.grow(rows, len(features), params, with_errors=False, bins_from=learned.where(F.col(period) == periods[0]))
    none = B.Model.of(B.Grown(np.zeros(1), [], []), edges, 0)
    models = {p: B.Model.of(grown, edges, i) if len(grown.base) else none for i, p in enumerate(periods)}
    return _by_own_model(encoded.where("holdout"), len(features), models, period).select(*keys, "estimate")


def cv_curve(errors: DataFrame) -> DataFrame:
    """Mean and population deviation across folds of train and test RMSE, per round."""
    train, test = F.col("is_train"), ~F.col("is_train")
    return errors.groupBy("round").agg(
        F.avg(F.when(train, F.col("rmse"))).alias("train_rmse_mean"),
        F.stddev_pop(F.when(train, F.col("rmse"))).alias("train_rmse_std"),
        F.avg(F.when(test, F.col("rmse"))).alias("test_rmse_mean"),
        F.stddev_pop(F.when(test, F.col("rmse"))).alias("test_rmse_std"),
    )


def cv_summary(curve: DataFrame, money_per_share: float = 255.4) -> DataFrame:
    """Lowest mean test RMSE, lowest test spread (independently), the best round and its spread."""
    best = F.min_by(F.struct("round", "test_rmse_std"), F.struct("test_rmse_mean", "round"))
    return curve.agg(
        F.min("test_rmse_mean").alias("min_test_rmse_mean"),
        F.min("test_rmse_std").alias("min_test_rmse_std"),
        best.alias("_best"),
    ).select(
        "min_test_rmse_mean",
        "min_test_rmse_std",
        F.col("_best.round").alias("best_round"),
        F.col("_best.test_rmse_std").alias("best_round_std"),
        (F.col("min_test_rmse_mean") * money_per_share).alias("min_test_rmse_mean_millions"),
        (F.col("min_test_rmse_std") * money_per_share).alias("min_test_rmse_std_millions"),
    )


def split_importance(spark: SparkSession, fitted: FittedValuation) -> DataFrame:
    """Splits per feature over all trees, ranked."""
    ranked = spark.read.parquet(f"{fitted.folder}/model").where("feature is not null").groupBy("feature").agg(F.count("*").alias("splits"))
    # The window orders at most one row per feature column.
    return ranked.select("feature", "splits", F.rank().over(Window.orderBy(F.col("splits").desc())).alias("rank"))


def guide_line(rows: DataFrame, pred: str = "prediction", label: str = LABEL) -> DataFrame:
    """Rows with the ends of the line from (min prediction, min label) to (max prediction, max label)."""
    ends = rows.agg(
        F.min(pred).alias("line_x0"), F.min(label).alias("line_y0"),
        F.max(pred).alias("line_x1"), F.max(label).alias("line_y1"),
    )
    # The ends are one row: attach them with a broadcast equi-join on a constant key.
    return rows.withColumn("_one", F.lit(1)).join(F.broadcast(ends.withColumn("_one", F.lit(1))), "_one").drop("_one")
