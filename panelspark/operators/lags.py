"""The wide lag-feature table: one row per (player, year_signed) of the cohort.

For each cohort contract (one per player and signing year, the highest label winning) the panel
seasons of that name before the signing year are pivoted into columns ``lag{k}_{measure}`` where
k = year_signed - season. Lags are calendar distances: a skipped season leaves its columns null.
Contracts without any earlier season are not in the table.

Columns: player, year_signed, apy_cap_pct, holdout, draft_year, draft_overall, then for k = 1..K
the 45 measures (42 season statistics and three team ratings) as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.contracts import dedup_per_year
from panelspark.operators.history import one_season_per_name, prior_seasons
from panelspark.operators.panel import LAG_MEASURES

FIRST_SEASON = 2013
LAST_SIGNING_YEAR = 2025
# Lags 1..12 cover every history season 2013.. for contracts signed up to 2025.
DEFAULT_LAGS = list(range(1, LAST_SIGNING_YEAR - FIRST_SEASON + 1))
KEY_COLUMNS = ["player", "year_signed"]
CONTRACT_FEATURES = ["draft_year", "draft_overall"]


def lag_name(k: int, measure: str) -> str:
    return f"lag{k}_{measure}"


def lag_columns(lags: list[int] = DEFAULT_LAGS, measures: list[str] = LAG_MEASURES) -> list[str]:
    return [lag_name(k, m) for k in lags for m in measures]


def long_history(cohort_contracts: DataFrame, panel: DataFrame, measures: list[str] = LAG_MEASURES) -> DataFrame:
    """(player, year_signed, offset, measure, value): each pre-signing season's measures as rows."""
    contracts = dedup_per_year(cohort_contracts).select("player", "year_signed")
    hist = prior_seasons(contracts, one_season_per_name(panel), ["player", "season", *measures])
    return hist.select(
        "player", "year_signed", "offset",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
        ])).alias("_mv"),
    ).select("player", "year_signed", "offset", "_mv.measure", "_mv.value")


def lag_feature_table(
    cohort_contracts: DataFrame,
    panel: DataFrame,
    holdout_players: list[str] | None = None,
    lags: list[int] = DEFAULT_LAGS,
    measures: list[str] = LAG_MEASURES,
) -> DataFrame:
    """Build the wide table from one map of seasons for each name.

    The seasons of a name are few, so they are packed into one cell and joined to its contracts; each lag is then looked
    up by its season. No aggregate has to hold wide rows, and the panel is shuffled once, by name. A season older than
    the largest lag is an error, never dropped.
    """
    contracts = dedup_per_year(cohort_contracts).select(
        "player", "year_signed", "apy_cap_pct", *CONTRACT_FEATURES
    )
    known = panel.where(F.col("player").isNotNull() & F.col("season").isNotNull()).repartition("player")
    season = F.struct("season", F.expr(f"struct({', '.join(f'CAST(`{m}` AS DOUBLE) AS `{m}`' for m in measures)})"))
    seasons = one_season_per_name(known).groupBy("player").agg(
        F.map_from_entries(F.collect_list(season)).alias("_seasons"), F.min("season").alias("_first"))
    rows = contracts.join(seasons, "player").where("_first < year_signed")
    beyond = F.raise_error(F.lit(f"a season lies more than {max(lags)} years before the contract; pass more lags")).cast("int")
    year = F.when(F.col("year_signed") - F.col("_first") > max(lags), beyond).otherwise(F.col("year_signed"))
    found = rows.select(*contracts.columns, *[F.element_at("_seasons", year - k).alias(f"_{k}") for k in lags])
    names = list(holdout_players or [])
    holdout = F.col("player").isin(names) if names else F.lit(False)
    # Hundreds of columns: as SQL text they are planned far sooner than as column objects.
    return found.withColumn("holdout", holdout).selectExpr(
        "player", "year_signed", "apy_cap_pct", "holdout", *CONTRACT_FEATURES,
        *[f"`_{k}`.`{m}` AS `{lag_name(k, m)}`" for k in lags for m in measures],
    )


def season_features(panel: DataFrame, distances: list[int], measures: list[str] = LAG_MEASURES) -> DataFrame:
    """Each player's every panel season with its own measures and those of earlier seasons.

    Columns: player_id, season, player, then ``ago{k}_{measure}`` as doubles, k the distance in years (0: the season
    itself). Seasons without a row leave nulls.
    """
    season = panel.select("player_id", "season", "player")
    earlier = panel.select(F.col("player_id").alias("_id"), F.col("season").alias("_season"), *measures)
    pairs = season.join(earlier, (F.col("player_id") == F.col("_id")) & (F.col("_season") <= F.col("season")))
    by_distance = pairs.withColumn("_ago", F.col("season") - F.col("_season")).groupBy("player_id", "season", "player").pivot("_ago", distances)
    wide = by_distance.agg(*[F.first(F.col(m).cast("double")).alias(m) for m in measures])
    return wide.select("player_id", "season", "player", *[F.col(f"{k}_{m}").alias(f"ago{k}_{m}") for k in distances for m in measures])


def _fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """A hash of the values; sums of doubles may differ in their last digits from run to run, so nine decimals count."""
    kinds = dict(df.dtypes)
    # The hash skips nulls, so which columns are null goes in as well.
    return F.xxhash64(*[F.round(c, 9) if kinds[c] == "double" else F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


def lag_inputs(
    cohort_contracts: DataFrame, panel: DataFrame, holdout_players: list[str] | None = None, measures: list[str] = LAG_MEASURES
) -> DataFrame:
    """(player, year_signed, inputs): for each row of the wide table, a number that changes with anything it is made of."""
    contracts = dedup_per_year(cohort_contracts)
    contracts = contracts.select(*KEY_COLUMNS, _fingerprint(contracts, ["apy_cap_pct", *CONTRACT_FEATURES]).alias("_contract"))
    seasons = one_season_per_name(panel)
    seasons = seasons.select("player", "season", _fingerprint(seasons, ["season", *measures]).alias("_season"))
    history = prior_seasons(contracts, seasons).groupBy(*KEY_COLUMNS, "_contract").agg(F.sum(F.col("_season").cast("decimal(38,0)")).alias("_history"))
    names = list(holdout_players or [])
    held = F.col("player").isin(names) if names else F.lit(False)
    return history.select(*KEY_COLUMNS, F.xxhash64("_contract", "_history", held).alias("inputs"))
