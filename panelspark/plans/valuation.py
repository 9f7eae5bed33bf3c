"""Model-stage jobs: training matrix, fit, cross-validation, estimates and diagnostics.

Every job starts from the wide lag-feature table built from the raw tables. Within one session,
the table is written once per tables folder and read back, and the valuation model and the
cross-validation are fitted once, so the diagnostic jobs (residuals, importance, guide line) all
describe the same fitted model.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.functions.labels import is_valid_label
from panelspark.ml import booster as B
from panelspark.ml import valuation as V
from panelspark.ml.prepare import LABEL, feature_columns, float32, training_rows
from panelspark.operators.lags import DEFAULT_LAGS, lag_name
from panelspark.operators.panel import LAG_MEASURES, PANEL_MEASURES
from panelspark.operators.snapshots import current_rows
from panelspark.plans import sqltext as Q
from panelspark.plans.common import Inputs, default_holdout
from panelspark.session import output_root, run_id
from panelspark.sources.csv import read_csv, write_csv
from panelspark.sources.publish import publish, read_latest
from panelspark.sources.tables import STAT_FAMILIES, STEMS

_LOCK = threading.Lock()
_MEMO: dict[tuple, object] = {}


def _inputs_state(spark: SparkSession, tables_dir: str) -> object:
    """A number that changes when a file of the input tables is added, removed or rewritten; no file is read."""
    paths = [f"{tables_dir}/{name}.parquet" for name in (*STAT_FAMILIES, "schedules", "player_contracts")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.agg(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()[0]


def _memo(spark: SparkSession, key: tuple, build):
    """What ``build`` returned for ``key`` (kind, tables folder, ...) and the input files as they are now."""
    full = (spark.sparkContext.applicationId, _inputs_state(spark, key[1]), *key)
    with _LOCK:
        if full in _MEMO:
            return _MEMO[full]
    value = build()
    with _LOCK:
        _MEMO.setdefault(full, value)
        return _MEMO[full]


def lag_table(spark: SparkSession, tables_dir: str, holdout_players: list[str] | None = None) -> DataFrame:
    """The lag-feature table of ``tables_dir``, written once under the output folder and read back."""

    def build() -> str:
        path = f"{output_root(spark)}/lag-features-{run_id()}"
        inputs = Inputs(spark, tables_dir).keep(f"{path}-inputs")
        names = default_holdout(inputs) if holdout_players is None else holdout_players
        inputs.lag_table(names).write.mode("errorifexists").parquet(path)
        return path

    key = ("lag", tables_dir, None if holdout_players is None else tuple(holdout_players))
    return spark.read.parquet(_memo(spark, key, build))


def fitted_model(spark: SparkSession, tables_dir: str, params: B.BoostParams = B.BoostParams()) -> tuple[V.FittedValuation, DataFrame]:
    """The valuation fitted on the lag table's training rows, and its in-sample rows (written)."""

    def build():
        fitted, in_sample = V.fit(spark, lag_table(spark, tables_dir), params)
        path = f"{fitted.folder}/in_sample"
        in_sample.write.mode("errorifexists").parquet(path)
        return fitted.folder, path

    folder, path = _memo(spark, ("fit", tables_dir, params), build)
    return V.load(spark, folder), spark.read.parquet(path)


def cv_errors(spark: SparkSession, tables_dir: str, params: B.BoostParams = B.BoostParams(), folds: int = V.CV_FOLDS) -> DataFrame:
    """Per fold, round and side: RMSE of the ten-fold cross-validation (written once per session)."""

    def build() -> str:
        errors = V.cross_validate(spark, lag_table(spark, tables_dir), params, folds)
        path = f"{output_root(spark)}/cv-errors-{run_id()}"
        errors.write.mode("errorifexists").parquet(path)
        return path

    return spark.read.parquet(_memo(spark, ("cv", tables_dir, params, folds), build))


def training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows as model input: label apart, features as a single-precision array with
    missing cells null, in the table's column order."""
    table = lag_table(spark, tables_dir)
    features = feature_columns(table)
    cells = [float32(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))) for c in features]
    return training_rows(table).select(
        "player", "year_signed", F.col(LABEL).alias("label"), F.array(*cells).alias("features")
    )


def label_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and extremes of the training labels and signing years."""
    train = training_rows(lag_table(spark, tables_dir))
    return train.agg(
        F.count("*").alias("rows"),
        F.min(LABEL).alias("min_label"),
        F.max(LABEL).alias("max_label"),
        F.min("year_signed").alias("min_year_signed"),
        F.max("year_signed").alias("max_year_signed"),
    )


def apply_training_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows' present feature values scaled with training-only statistics, in long form."""
    table = lag_table(spark, tables_dir)
    prep, _ = V.prepare(table)
    s = prep.scaling
    # One row per feature: bounded by the table's width.
    stats = spark.createDataFrame(
        [(c, s.mean[c], s.scale[c]) for c in s.features], "feature string, mean double, scale double"
    )
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("raw")) for c in s.features])
    long = (
        table.where(F.col("holdout"))
        .select("player", "year_signed", F.inline(cells))
        .where(F.col("raw").isNotNull() & ~F.isnan("raw"))
    )
    return long.join(F.broadcast(stats), "feature", "left").select(
        "player", "year_signed", "feature", "raw", ((F.col("raw") - F.col("mean")) / F.col("scale")).alias("scaled")
    )


def boosted_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample predictions of the 100-round penalised boosted model on all training rows."""
    _, in_sample = fitted_model(spark, tables_dir)
    return in_sample.select("player", "year_signed", LABEL, "prediction")


def training_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual minus predicted share for every training row, the signing year on the same row."""
    rows = boosted_regression(spark, tables_dir)
    return rows.withColumn("residual", F.col(LABEL) - F.col("prediction"))


def predicted_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction and label per training row with the ends of the guide line on every row."""
    return V.guide_line(boosted_regression(spark, tables_dir))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ranked by the number of tree splits that use them."""
    fitted, _ = fitted_model(spark, tables_dir)
    return V.split_importance(spark, fitted)


def regularized_leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round and leaf of the fitted model: training rows in the leaf and its value after
    L1/L2 shrinkage; leaves whose residual sum does not exceed the L1 penalty are ``zeroed``."""
    fitted, _ = fitted_model(spark, tables_dir)
    leaves = V.leaf_values(spark, fitted)
    return leaves.select("round", "leaf", "rows", "value", (F.col("value") == 0).alias("zeroed"))


def value_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated cap share and money value of the held-out contracts."""
    fitted, _ = fitted_model(spark, tables_dir)
    holdout = lag_table(spark, tables_dir).where(F.col("holdout"))
    return V.estimates(fitted, holdout).select(
        "player", "year_signed", LABEL, "estimated_apy_cap_pct", "estimated_apy_millions"
    )


def holdout_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved preparation and model and score the holdout rows, aligned by column name."""
    fitted, _ = fitted_model(spark, tables_dir)
    saved = V.load(spark, fitted.folder)
    holdout = lag_table(spark, tables_dir).where(F.col("holdout"))
    return saved.score(holdout, ["player", "year_signed", LABEL], "estimated_apy_cap_pct")


def cv_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-fold cross-validation: per round, mean and spread of train and test RMSE."""
    return V.cv_curve(cv_errors(spark, tables_dir))


def cv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest mean test RMSE, lowest spread, best round and its spread, also in money."""
    return V.cv_summary(cv_curve(spark, tables_dir))


def training_feature_rows(table: DataFrame) -> DataFrame:
    """Training-side rows of the lag table as written for the model stage (no name, no flag)."""
    return table.where(~F.col("holdout")).drop("player", "holdout")


def feature_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training feature rows as one headed CSV (NA for missing) and read it back."""
    table = lag_table(spark, tables_dir)
    rows = training_feature_rows(table)
    target = out_dir or f"{output_root(spark)}/training-features"
    version = write_csv(rows, target)
    back = read_csv(spark, version, rows.schema)
    return back.select("year_signed", LABEL, "draft_year", "draft_overall", "lag1_attempts")


class MissingLabel(ValueError):
    """Raised when a feature file lacks the label column."""


def model_stage(
    spark: SparkSession,
    train: DataFrame,
    holdout: DataFrame,
    out_dir: str,
    params: B.BoostParams = B.BoostParams(),
    keys: list[str] = ["player", "year_signed"],
    cross_validation: bool = True,
) -> DataFrame:
    """Validate, cross-validate, fit, estimate and write the diagnostics of one model stage.

    ``train`` and ``holdout`` are feature rows with the label; features are their numeric
    columns except the label. Writes under ``out_dir``: the fitted preparation and model, the
    cross-validation curve and summary (unless ``cross_validation`` is off: the estimates do not
    depend on them), split-count importance, in-sample residuals and the predicted-versus-actual
    table, and the estimates. Returns the estimates.
    """
    for name, rows in (("training", train), ("holdout", holdout)):
        if LABEL not in rows.columns:
            raise MissingLabel(f"the {name} feature rows have no {LABEL} column")
    table = train.withColumn("holdout", F.lit(False)).unionByName(
        holdout.withColumn("holdout", F.lit(True)), allowMissingColumns=True
    )
    key_cols = [k for k in keys if k in table.columns]
    folds = key_cols if "player" in key_cols else []
    fitted, in_sample, errors = V.fit_and_validate(
        spark, table, params, key_cols, folder=f"{out_dir}/model", folds=V.CV_FOLDS if cross_validation else 0, fold_keys=folds
    )
    if cross_validation:
        V.cv_curve(errors).write.mode("errorifexists").parquet(f"{out_dir}/cv_curve")
        curve = spark.read.parquet(f"{out_dir}/cv_curve")
        V.cv_summary(curve).write.mode("errorifexists").parquet(f"{out_dir}/cv_summary")
    V.split_importance(spark, fitted).write.mode("errorifexists").parquet(f"{out_dir}/feature_importance")
    in_sample.write.mode("errorifexists").parquet(f"{out_dir}/in_sample")
    rows = spark.read.parquet(f"{out_dir}/in_sample")
    rows.withColumn("residual", F.col(LABEL) - F.col("prediction")).write.mode("errorifexists").parquet(f"{out_dir}/residuals")
    V.guide_line(rows).write.mode("errorifexists").parquet(f"{out_dir}/predicted_vs_actual")
    held = table.where(F.col("holdout"))
    V.estimates(fitted, held, key_cols).write.mode("errorifexists").parquet(f"{out_dir}/estimates")
    return spark.read.parquet(f"{out_dir}/estimates")


def write_feature_files(table: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the training and holdout rows of a lag table as headed CSVs (NA for missing), in
    table column order without the name and the flag; returns the two version paths."""
    train = table.where(~F.col("holdout")).drop("player", "holdout")
    holdout = table.where(F.col("holdout")).drop("player", "holdout")
    return write_csv(train, f"{out_dir}/training"), write_csv(holdout, f"{out_dir}/holdout")


def same_types(rows: DataFrame, other: DataFrame) -> DataFrame:
    """``rows`` with text columns cast to the type that ``other`` gives them: a column without any value is read as text."""
    types = {f.name: f.dataType.simpleString() for f in other.schema}
    return rows.select(*[
        F.expr(f"try_cast(`{c}` AS {types[c]})").alias(c) if kind == "string" and types.get(c, "string") != "string" else F.col(f"`{c}`")
        for c, kind in rows.dtypes
    ])


def fit_from_files(
    spark: SparkSession, train_path: str, holdout_path: str, out_dir: str, params: B.BoostParams = B.BoostParams(), schema: StructType | None = None
) -> DataFrame:
    """The model stage on written feature files: headed CSVs with NA as missing, read by column name.

    Without a ``schema``, types are inferred from the values of both files.
    """
    train, holdout = read_csv(spark, train_path, schema), read_csv(spark, holdout_path, schema)
    return model_stage(spark, same_types(train, holdout), same_types(holdout, train), out_dir, params, keys=["year_signed"])


def fit_from_feature_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the training and holdout feature files of the tables, then run the model stage on
    the files alone: estimates for the holdout rows, diagnostics written beside them."""
    root = f"{output_root(spark)}/feature-files-{run_id()}"
    table = lag_table(spark, tables_dir)
    train_path, holdout_path = write_feature_files(table, root)
    out = fit_from_files(spark, train_path, holdout_path, f"{root}/model-stage", schema=table.drop("player", "holdout").schema)
    return out.select("year_signed", LABEL, "estimated_apy_cap_pct", "estimated_apy_millions")


def end_to_end_valuation(spark: SparkSession, tables_dir: str, holdout_players: list[str] | None = None) -> DataFrame:
    """Raw exports, schedules and contracts to written estimates for the held-out players.

    Each step publishes its table under one run folder: the four clean statistics families,
    the team rating table, the training and holdout feature files, the model stage's outputs
    and the estimates. A rerun writes a new run folder, so a stopped run never leaves partial
    output that a later run appends to.
    """
    root = f"{output_root(spark)}/valuation-run-{run_id()}"
    inputs = Inputs(spark, tables_dir)
    clean = {}
    for family in STAT_FAMILIES:
        publish(current_rows(inputs.raw(family), STEMS[family]), f"{root}/clean/{family}", partition_by=["season"])
        clean[family] = read_latest(spark, f"{root}/clean/{family}")
    published = _CleanInputs(spark, tables_dir, clean)
    publish(published.team_ratings, f"{root}/team_ratings")
    published.keep(f"{root}/inputs")
    names = default_holdout(published) if holdout_players is None else list(holdout_players)
    if not names:
        raise ValueError("end-to-end valuation needs at least one holdout name")
    table_path = f"{root}/lag_features"
    published.lag_table(names).write.mode("errorifexists").parquet(table_path)
    table = spark.read.parquet(table_path)
    write_feature_files(table, f"{root}/feature_files")
    train = table.where(~F.col("holdout")).drop("holdout")
    holdout = table.where(F.col("holdout")).drop("holdout")
    # The validation curve is its own job (cv_curve); the estimates do not depend on it.
    out = model_stage(spark, train, holdout, f"{root}/model_stage", cross_validation=False)
    return out.select("player", "year_signed", LABEL, "estimated_apy_cap_pct", "estimated_apy_millions")


class _CleanInputs(Inputs):
    """Inputs whose statistics families come from already published clean tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, clean: dict[str, DataFrame]):
        super().__init__(spark, tables_dir)
        self._clean = clean

    def current(self, family: str) -> DataFrame:
        return self._clean[family]


def lag_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide lag-feature table: one row per cohort (player, year_signed) with earlier panel
    seasons, the label, the holdout flag, draft position, and lag{k}_{measure} for k = 1..12."""
    return lag_table(spark, tables_dir)


def _lag_feature_table_sql() -> str:
    dedup = (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player, year_signed ORDER BY "
        f"(CASE WHEN apy_cap_pct IS NULL OR isnan(apy_cap_pct) THEN 1 ELSE 0 END), apy_cap_pct DESC, "
        f"otc_id ASC NULLS LAST, position ASC NULLS LAST, team ASC NULLS LAST, years ASC NULLS LAST, "
        f"apy ASC NULLS LAST) AS _rn FROM {Q.cohort_sql(PANEL_MEASURES)} WHERE player IS NOT NULL) WHERE _rn = 1)"
    )
    one_per_name = (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player, season ORDER BY "
        f"attempts DESC NULLS LAST, player_id ASC NULLS LAST) AS _rn FROM {Q.panel_sql(PANEL_MEASURES)}) WHERE _rn = 1)"
    )
    cells = ", ".join(
        f"max(CASE WHEN c.year_signed - p.season = {k} THEN CAST(p.{m} AS DOUBLE) END) AS {lag_name(k, m)}"
        for k in DEFAULT_LAGS
        for m in LAG_MEASURES
    )
    table = (
        f"(SELECT c.player, c.year_signed, c.apy_cap_pct, c.draft_year, c.draft_overall, {cells} "
        f"FROM {dedup} c JOIN {one_per_name} p ON p.player = c.player AND p.season < c.year_signed "
        f"GROUP BY c.player, c.year_signed, c.apy_cap_pct, c.draft_year, c.draft_overall)"
    )
    holdout = (
        f"(SELECT player FROM {table} t WHERE year_signed = (SELECT max(year_signed) FROM {table}) "
        f"AND apy_cap_pct IS NOT NULL AND NOT isnan(apy_cap_pct) ORDER BY apy_cap_pct DESC, player LIMIT 1)"
    )
    lags = ", ".join(lag_name(k, m) for k in DEFAULT_LAGS for m in LAG_MEASURES)
    return (
        f"SELECT player, year_signed, apy_cap_pct, (player IN {holdout}) AS holdout, draft_year, draft_overall, {lags} "
        f"FROM {table}"
    )


LAG_FEATURE_TABLE_SQL = _lag_feature_table_sql()
_VALID = "apy_cap_pct IS NOT NULL AND NOT isnan(apy_cap_pct) AND abs(apy_cap_pct) < 3.4028234663852886e38"

LABEL_RANGE_SQL = (
    f"SELECT count(*) AS rows, min(apy_cap_pct) AS min_label, max(apy_cap_pct) AS max_label, "
    f"min(year_signed) AS min_year_signed, max(year_signed) AS max_year_signed "
    f"FROM ({LAG_FEATURE_TABLE_SQL}) WHERE NOT holdout AND {_VALID}"
)

FEATURE_CSV_EXPORT_SQL = (
    f"SELECT year_signed, apy_cap_pct, draft_year, draft_overall, lag1_attempts "
    f"FROM ({LAG_FEATURE_TABLE_SQL}) WHERE NOT holdout"
)


def _apply_training_scaling_sql() -> str:
    features = ["year_signed", "draft_year", "draft_overall"] + [lag_name(k, m) for k in DEFAULT_LAGS for m in LAG_MEASURES]
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in features)
    wide = f"(SELECT player, year_signed AS _ys, holdout, apy_cap_pct, {casts} FROM ({LAG_FEATURE_TABLE_SQL}))"
    long = (
        f"(SELECT * FROM (UNPIVOT {wide} ON COLUMNS(* EXCLUDE (player, _ys, holdout, apy_cap_pct)) "
        f"INTO NAME feature VALUE raw) WHERE NOT isnan(raw))"
    )
    stats = (
        f"(SELECT feature, avg(raw) AS m, stddev_pop(raw) AS s FROM {long} "
        f"WHERE NOT holdout AND {_VALID} AND abs(raw) < 3.4028234663852886e38 GROUP BY feature)"
    )
    return (
        f"SELECT l.player, l._ys AS year_signed, l.feature, l.raw, "
        f"(l.raw - st.m) / (CASE WHEN st.s = 0 THEN 1 ELSE st.s END) AS scaled "
        f"FROM {long} l LEFT JOIN {stats} st ON st.feature = l.feature WHERE l.holdout"
    )


APPLY_TRAINING_SCALING_SQL = _apply_training_scaling_sql()


def _training_matrix_sql() -> str:
    features = ["year_signed", "draft_year", "draft_overall"] + [lag_name(k, m) for k in DEFAULT_LAGS for m in LAG_MEASURES]
    cells = ", ".join(
        f"CAST(CAST((CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END) AS FLOAT) AS DOUBLE)"
        for c in features
    )
    return (
        f"SELECT player, year_signed, apy_cap_pct AS label, [{cells}] AS features "
        f"FROM ({LAG_FEATURE_TABLE_SQL}) WHERE NOT holdout AND {_VALID}"
    )


TRAINING_MATRIX_SQL = _training_matrix_sql()


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature of the lag table: rows, mean of present values and missing share on the
    training side (valid label, not held out) and on the holdout side.

    The features are unpivoted into (feature, value) cells and aggregated per (feature, side),
    so partial aggregates are combined map-side and only features x sides rows are shuffled.
    """
    table = lag_table(spark, tables_dir)
    features = feature_columns(table)
    side = F.when(F.col("holdout"), F.lit("holdout")).when(is_valid_label(LABEL), F.lit("train"))
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
    long = table.select(side.alias("side"), F.inline(cells)).where(F.col("side").isNotNull())
    v = F.nanvl(F.col("value"), F.lit(None).cast("double"))
    per_side = long.groupBy("feature", "side").agg(
        F.count("*").alias("rows"), F.avg(v).alias("mean"), (F.count_if(v.isNull()) / F.count("*")).alias("missing_share")
    )
    train, held = per_side.where(F.col("side") == "train").alias("t"), per_side.where(F.col("side") == "holdout").alias("h")
    return train.join(held, "feature", "full_outer").select(
        "feature",
        F.col("t.rows").alias("train_rows"), F.col("t.mean").alias("train_mean"), F.col("t.missing_share").alias("train_missing_share"),
        F.col("h.rows").alias("holdout_rows"), F.col("h.mean").alias("holdout_mean"), F.col("h.missing_share").alias("holdout_missing_share"),
    )


def _feature_drift_sql() -> str:
    features = ["year_signed", "draft_year", "draft_overall"] + [lag_name(k, m) for k in DEFAULT_LAGS for m in LAG_MEASURES]
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in features)
    sided = (
        f"(SELECT (CASE WHEN holdout THEN 'holdout' WHEN {_VALID} THEN 'train' END) AS side, {casts} "
        f"FROM ({LAG_FEATURE_TABLE_SQL}))"
    )
    names = ", ".join(f"'{c}'" for c in features)
    present = (
        f"(SELECT side, feature, count(*) AS n, avg(value) AS mean FROM "
        f"(UNPIVOT {sided} ON COLUMNS(* EXCLUDE (side)) INTO NAME feature VALUE value) "
        f"WHERE side IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2)"
    )
    per_side = (
        f"(SELECT f.feature, s.side, s.rows, p.mean, (s.rows - coalesce(p.n, 0)) / s.rows AS missing_share "
        f"FROM (SELECT unnest([{names}]) AS feature) f "
        f"CROSS JOIN (SELECT side, count(*) AS rows FROM {sided} WHERE side IS NOT NULL GROUP BY side) s "
        f"LEFT JOIN {present} p ON p.feature = f.feature AND p.side = s.side)"
    )
    return (
        f"SELECT coalesce(t.feature, h.feature) AS feature, t.rows AS train_rows, t.mean AS train_mean, "
        f"t.missing_share AS train_missing_share, h.rows AS holdout_rows, h.mean AS holdout_mean, "
        f"h.missing_share AS holdout_missing_share "
        f"FROM (SELECT * FROM {per_side} WHERE side = 'train') t "
        f"FULL OUTER JOIN (SELECT * FROM {per_side} WHERE side = 'holdout') h ON t.feature = h.feature"
    )


FEATURE_DRIFT_SQL = _feature_drift_sql()
