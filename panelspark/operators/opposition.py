"""Strength of the run defences a team faced in a season.

Each game becomes two team-side rows (home and away, with the opponent), joined to a grid of every
rated team and every season so that teams without games keep a row. The opponent's rating for the
same season is attached, and the score blends the home and away opponent means by game counts.
Undefined results are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.codes import SCHEDULE_CODES, recode

FIRST_SEASON = 2013
LAST_SEASON = 2023


def recode_schedule(schedules: DataFrame, codes: dict[str, str] = SCHEDULE_CODES) -> DataFrame:
    """Schedule team codes converted to the statistics vendor's codes."""
    return recode(schedules, codes, ["home_team", "away_team"])


def season_range(schedules: DataFrame, lo: int = FIRST_SEASON, hi: int = LAST_SEASON) -> DataFrame:
    """Games with lo <= season <= hi (a pushed-down scan filter), recoded."""
    return recode_schedule(schedules.where(F.col("season").between(lo, hi)))


def team_season_grid(ratings: DataFrame, lo: int = FIRST_SEASON, hi: int = LAST_SEASON) -> DataFrame:
    """Every season lo..hi for every team that has a rating row in any season.

    The seasons are generated per team with ``explode(sequence)``, a narrow operation, instead of
    a cartesian product with a season table.
    """
    return (
        ratings.select("team_name").where(F.col("team_name").isNotNull()).distinct()
        .select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("season"), "team_name")
    )


def game_sides(recoded_schedules: DataFrame) -> DataFrame:
    """Two rows per game: (season, team_name, side, game_id, opponent)."""
    return recoded_schedules.select(
        "season",
        "game_id",
        F.inline(
            F.array(
                F.struct(F.col("home_team").alias("team_name"), F.lit("home").alias("side"), F.col("away_team").alias("opponent")),
                F.struct(F.col("away_team").alias("team_name"), F.lit("away").alias("side"), F.col("home_team").alias("opponent")),
            )
        ),
    ).select("season", "team_name", "side", "game_id", "opponent")


def team_game_sides(grid: DataFrame, recoded_schedules: DataFrame) -> DataFrame:
    """Grid cells with their games by side; a cell without games keeps one all-null row."""
    return grid.join(game_sides(recoded_schedules), ["season", "team_name"], "left").select(
        "season", "team_name", "side", "game_id", "opponent"
    )


def opponent_ratings(sides: DataFrame, ratings: DataFrame) -> DataFrame:
    """Attach the opponent's same-season rating to every team-game side with a game."""
    opp = ratings.select(
        F.col("team_name").alias("opponent"), "season", F.col("run_def_grade").alias("opponent_rating")
    )
    return sides.where(F.col("game_id").isNotNull()).join(opp, ["opponent", "season"], "left").select(
        "season", "team_name", "side", "game_id", "opponent", "opponent_rating"
    )


def side_counts(grid: DataFrame, rated_sides: DataFrame) -> DataFrame:
    """Per grid cell: games and mean rated-opponent rating on each side (zero games included)."""
    per_cell = rated_sides.groupBy("season", "team_name").agg(
        F.count_if(F.col("side") == "home").alias("home_games"),
        F.count_if(F.col("side") == "away").alias("away_games"),
        F.avg(F.when(F.col("side") == "home", F.col("opponent_rating"))).alias("home_mean"),
        F.avg(F.when(F.col("side") == "away", F.col("opponent_rating"))).alias("away_mean"),
    )
    return grid.join(per_cell, ["season", "team_name"], "left").select(
        "season",
        "team_name",
        F.coalesce("home_games", F.lit(0)).cast("bigint").alias("home_games"),
        F.coalesce("away_games", F.lit(0)).cast("bigint").alias("away_games"),
        "home_mean",
        "away_mean",
    )


def opposition_score(counts: DataFrame) -> DataFrame:
    """Blend the side means by game counts; null if a side mean is undefined or no games."""
    h, a = F.col("home_games"), F.col("away_games")
    score = F.try_divide(F.col("home_mean") * h + F.col("away_mean") * a, (h + a).cast("double"))
    return counts.select(
        "season",
        "team_name",
        F.when(F.col("home_mean").isNull() | F.col("away_mean").isNull() | ((h + a) == 0), F.lit(None).cast("double"))
        .otherwise(score)
        .alias("run_def_score"),
    )


def opposition_strength(defense_ratings: DataFrame, schedules: DataFrame, lo: int = FIRST_SEASON, hi: int = LAST_SEASON) -> DataFrame:
    """(season, team_name, run_def_score) for every grid cell."""
    grid = team_season_grid(defense_ratings, lo, hi)
    sides = team_game_sides(grid, recode_schedule(schedules))
    rated = opponent_ratings(sides, defense_ratings)
    return opposition_score(side_counts(grid, rated))
