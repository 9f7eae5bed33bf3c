"""The halfback season panel: qualifying rushing seasons with their team's context ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.codes import OFFENSE_CODES, recode
from panelspark.sources.tables import RUSHING_MEASURES

PANEL_POSITION = "HB"
MIN_ATTEMPTS = 17
CONTEXT_RATINGS = ["pass_grade", "run_block_grade", "run_def_score"]
# The 42 per-season measures carried into the panel, then the three team ratings.
PANEL_MEASURES = ["player_game_count"] + RUSHING_MEASURES
LAG_MEASURES = PANEL_MEASURES + CONTEXT_RATINGS


def filter_position(df: DataFrame, position: str = PANEL_POSITION, col: str = "position") -> DataFrame:
    """Exact, case-sensitive category filter (pushed into the scan when it can be)."""
    return df.where(F.col(col) == F.lit(position))


def filter_min_volume(df: DataFrame, threshold: int = MIN_ATTEMPTS, col: str = "attempts") -> DataFrame:
    """Rows strictly above the volume threshold."""
    return df.where(F.col(col) > F.lit(threshold))


def drop_by_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Drop top-level columns whose name starts with ``prefix``, ignoring case."""
    p = prefix.lower()
    return df.drop(*[c for c in df.columns if c.lower().startswith(p)])


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop named columns, failing on a name the frame does not have (Spark would ignore it)."""
    unknown = sorted(set(cols) - set(df.columns))
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    return df.drop(*cols)


def enriched_panel(
    current_rushing: DataFrame,
    team_ratings: DataFrame,
    position: str = PANEL_POSITION,
    min_attempts: int = MIN_ATTEMPTS,
    codes: dict[str, str] = OFFENSE_CODES,
    context: list[str] = CONTEXT_RATINGS,
) -> DataFrame:
    """Qualifying rushing seasons with pass, run-block and opposition ratings attached.

    ``team_ratings`` holds one row per (team_name, season) with the three context ratings (the
    combined rating table), so the panel takes a single left join; that side is bounded by teams
    x seasons and adaptive execution broadcasts it after measuring it.
    """
    rush = filter_min_volume(filter_position(current_rushing, position), min_attempts)
    rush = recode(rush, codes, ["team_name"])
    ctx = team_ratings.select("team_name", "season", *context)
    return rush.join(ctx, ["team_name", "season"], "left").select(
        "player", "player_id", "season", *PANEL_MEASURES, *context
    )


def namesakes(current_rushing: DataFrame) -> DataFrame:
    """(player, season) names carried by more than one player_id in the current rows."""
    return (
        current_rushing.groupBy("player", "season")
        .agg(F.count_distinct("player_id").alias("ids"), F.count("*").alias("rows"))
        .where(F.col("ids") > 1)
    )
