"""Contract (labelled event) selection and label handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.labels import cap_millions, is_valid_label, label_status
from panelspark.operators.quantiles import exact_quantiles

COHORT_POSITION = "RB"
COHORT_COLUMNS = [
    "player", "otc_id", "position", "team", "year_signed", "years", "apy", "apy_cap_pct",
    "draft_year", "draft_overall",
]


def distinct_contracts(contracts: DataFrame) -> DataFrame:
    """Contract rows equal in every column count once."""
    return contracts.dropDuplicates()


def label_last(col: str = "apy_cap_pct") -> Column:
    """Sort key that puts null and NaN labels after every number."""
    c = F.col(col)
    return F.when(c.isNull() | F.isnan(c), 1).otherwise(0)


def position_median(contracts: DataFrame, position: str = COHORT_POSITION, label: str = "apy_cap_pct") -> DataFrame:
    """One-row frame ``m``: exact median label over the position's distinct contracts."""
    rb = distinct_contracts(contracts).where(F.col("position") == F.lit(position))
    return exact_quantiles(rb, label, [0.5]).select(F.col("q_0").alias("m"))


def above_median(contracts: DataFrame, position: str = COHORT_POSITION, label: str = "apy_cap_pct") -> DataFrame:
    """Distinct contracts of the position whose label is strictly above that position's median.

    The median is a one-row frame joined on a constant key; Catalyst keeps it a broadcast of one
    row, and the contracts are never collected.
    """
    rb = distinct_contracts(contracts).where(F.col("position") == F.lit(position))
    m = position_median(contracts, position, label).withColumn("_k", F.lit(1))
    x = F.col(label)
    return (
        rb.withColumn("_k", F.lit(1))
        .join(F.broadcast(m), "_k")
        .where(x.isNotNull() & ~F.isnan(x) & (x > F.col("m")))
        .drop("_k", "m")
    )


def top_names(contracts: DataFrame, position: str = COHORT_POSITION) -> DataFrame:
    """Distinct player names with a contract of the position above its median."""
    return above_median(contracts, position).select("player").where(F.col("player").isNotNull()).distinct()


def panel_names(panel: DataFrame) -> DataFrame:
    return panel.select("player").where(F.col("player").isNotNull()).distinct()


def select_cohort(contracts: DataFrame, top: DataFrame, panel_players: DataFrame) -> DataFrame:
    """Contracts whose player is both a top and a panel player (two semi joins, rows never multiply)."""
    return contracts.join(top, "player", "left_semi").join(panel_players, "player", "left_semi")


def cohort(contracts: DataFrame, panel: DataFrame, position: str = COHORT_POSITION) -> DataFrame:
    """All distinct contracts, of any position and year, of names that have panel history and at
    least one contract of ``position`` above that position's median label (chosen on labels over
    all time)."""
    return select_cohort(distinct_contracts(contracts), top_names(contracts, position), panel_names(panel))


def dedup_per_year(contracts: DataFrame) -> DataFrame:
    """One contract per (player, year_signed): highest label (null/NaN last), then smallest
    otc_id, position, team, years, apy."""
    w = Window.partitionBy("player", "year_signed").orderBy(
        label_last(), F.col("apy_cap_pct").desc(), F.col("otc_id").asc_nulls_last(),
        F.col("position").asc_nulls_last(), F.col("team").asc_nulls_last(),
        F.col("years").asc_nulls_last(), F.col("apy").asc_nulls_last(),
    )
    return (
        contracts.where(F.col("player").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def sequence(contracts: DataFrame) -> DataFrame:
    """Number each name's contracts 0..n-1 in signing order (label descending within a year)."""
    w = Window.partitionBy("player").orderBy(
        F.col("year_signed").asc_nulls_last(), label_last(), F.col("apy_cap_pct").desc(),
        F.col("otc_id").asc_nulls_last(), F.col("position").asc_nulls_last(),
        F.col("team").asc_nulls_last(), F.col("value").asc_nulls_last(),
    )
    return contracts.withColumn("seq", (F.row_number().over(w) - 1).cast("int"))


def with_apy_millions(contracts: DataFrame) -> DataFrame:
    return contracts.withColumn("apy_millions", cap_millions("apy_cap_pct", "year_signed"))


def valid_labels(contracts: DataFrame, label: str = "apy_cap_pct") -> DataFrame:
    return contracts.where(is_valid_label(label))


def label_counts(contracts: DataFrame, label: str = "apy_cap_pct") -> DataFrame:
    """Per position: rows, each kind of unusable label, valid labels and exact repeats."""
    status = label_status(label)
    per_row = contracts.groupBy(*contracts.columns).agg(F.count("*").alias("_copies"))
    s = status
    return per_row.groupBy("position").agg(
        F.sum("_copies").cast("bigint").alias("contracts"),
        F.sum(F.when(s == "missing", F.col("_copies")).otherwise(0)).cast("bigint").alias("null_label"),
        F.sum(F.when(s == "nan", F.col("_copies")).otherwise(0)).cast("bigint").alias("nan_label"),
        F.sum(F.when(s == "infinite", F.col("_copies")).otherwise(0)).cast("bigint").alias("infinite_label"),
        F.sum(F.when(s == "too_large", F.col("_copies")).otherwise(0)).cast("bigint").alias("too_large"),
        F.sum(F.when(s == "valid", F.col("_copies")).otherwise(0)).cast("bigint").alias("valid"),
        (F.sum("_copies") - F.count("*")).cast("bigint").alias("exact_repeats"),
    )


def status_counts(contracts: DataFrame, label: str = "apy_cap_pct") -> DataFrame:
    return (
        contracts.select("position", label_status(label).alias("status"))
        .groupBy("position", "status")
        .agg(F.count("*").alias("contracts"))
    )


def holdout_parts(contracts: DataFrame, holdout_players: list[str]) -> DataFrame:
    """Tag contracts 'holdout' (listed name) or 'train' (other non-null name); drop null names."""
    names = list(holdout_players)
    listed = F.col("player").isin(names) if names else F.lit(False)
    return contracts.where(F.col("player").isNotNull()).withColumn(
        "part", F.when(listed, "holdout").otherwise("train")
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns, in table order."""
    from pyspark.sql.types import NumericType

    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def position_quantiles(contracts: DataFrame, probs: list[float], label: str = "apy_cap_pct") -> DataFrame:
    """Exact quantiles of the label per position over distinct contracts."""
    return exact_quantiles(distinct_contracts(contracts), label, probs, ["position"])
