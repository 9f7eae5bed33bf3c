"""Team-season ratings computed from the players of each team.

All ratings are grouped aggregates on (team_name, season). A team can hold a large share of a
table's rows (one team carries about a tenth of the rushing rows), so every rating is built from
sums and counts that Spark combines map-side before the shuffle; no team's rows are ever gathered
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.codes import DEFENSE_CODES, OFFENSE_CODES, recode
from panelspark.functions.labels import nan_to_null
from panelspark.functions.stats import weighted_mean

RATING_COLUMNS = ["run_def_grade", "run_block_grade", "pass_grade", "run_def_score"]


def defense_rating(current_defense: DataFrame, codes: dict[str, str] = DEFENSE_CODES) -> DataFrame:
    """Snap-weighted mean run-defence grade per (team_name, season)."""
    return (
        recode(current_defense, codes, ["team_name"])
        .groupBy("team_name", "season")
        .agg(weighted_mean("grades_run_defense", "snap_counts_run").alias("run_def_grade"))
    )


def blocking_rating(current_blocking: DataFrame, codes: dict[str, str] = OFFENSE_CODES) -> DataFrame:
    """Games-weighted mean run-block grade per (team_name, season)."""
    return (
        recode(current_blocking, codes, ["team_name"])
        .groupBy("team_name", "season")
        .agg(weighted_mean("grades_run_block", "player_game_count").alias("run_block_grade"))
    )


def season_leaders(current_passing: DataFrame, codes: dict[str, str] = OFFENSE_CODES) -> DataFrame:
    """Every passer tied for the most aimed passes of their (team_name, season).

    The maximum per team-season comes from a partially aggregated group-by and is joined back;
    the joined side has one row per team-season, so adaptive execution broadcasts it once its
    measured size is known, and a hot team never lands in a single window partition.
    """
    recoded = recode(current_passing, codes, ["team_name"])
    most = recoded.groupBy("team_name", "season").agg(F.max("aimed_passes").alias("_most"))
    return (
        recoded.join(most, ["team_name", "season"])
        .where(F.col("aimed_passes") == F.col("_most"))
        .drop("_most")
    )


def leader_pass_rating(current_passing: DataFrame, codes: dict[str, str] = OFFENSE_CODES) -> DataFrame:
    """Grade of each team-season's highest-volume passer; tied leaders averaged by games.

    Team-seasons whose passers all lack ``aimed_passes`` still get a row, with a null grade.
    """
    recoded = recode(current_passing, codes, ["team_name"])
    leaders = season_leaders(current_passing, codes)
    rated = leaders.groupBy("team_name", "season").agg(
        weighted_mean("grades_pass", "player_game_count").alias("pass_grade")
    )
    present = recoded.select("team_name", "season").distinct()
    return present.join(rated, ["team_name", "season"], "left")


def rating_inputs(
    current_defense: DataFrame,
    current_blocking: DataFrame,
    current_passing: DataFrame,
) -> DataFrame:
    """Rows and weight behind each team-season rating, combined by a union and one group-by."""
    zero = F.lit(0).cast("bigint")
    null_long = F.lit(None).cast("bigint")
    d = recode(current_defense, DEFENSE_CODES, ["team_name"]).select(
        "team_name", "season",
        F.when(nan_to_null("grades_run_defense").isNotNull(), 1).otherwise(0).cast("bigint").alias("defenders"),
        F.when(nan_to_null("grades_run_defense").isNotNull(), F.col("snap_counts_run")).cast("bigint").alias("def_weight"),
        zero.alias("blockers"), null_long.alias("block_weight"), zero.alias("passers"),
    )
    b = recode(current_blocking, OFFENSE_CODES, ["team_name"]).select(
        "team_name", "season", zero.alias("defenders"), null_long.alias("def_weight"),
        F.when(nan_to_null("grades_run_block").isNotNull(), 1).otherwise(0).cast("bigint").alias("blockers"),
        F.when(nan_to_null("grades_run_block").isNotNull(), F.col("player_game_count")).cast("bigint").alias("block_weight"),
        zero.alias("passers"),
    )
    p = recode(current_passing, OFFENSE_CODES, ["team_name"]).select(
        "team_name", "season", zero.alias("defenders"), null_long.alias("def_weight"),
        zero.alias("blockers"), null_long.alias("block_weight"), F.lit(1).cast("bigint").alias("passers"),
    )
    return (
        d.unionByName(b)
        .unionByName(p)
        .groupBy("team_name", "season")
        .agg(
            F.sum("defenders").alias("defenders"),
            F.sum("def_weight").alias("def_weight"),
            F.sum("blockers").alias("blockers"),
            F.sum("block_weight").alias("block_weight"),
            F.sum("passers").alias("passers"),
        )
    )


def combine_ratings(*ratings: DataFrame) -> DataFrame:
    """Full outer combination of per-team-season rating tables on (team_name, season).

    Each input has at most one row per key, so a union and one group-by taking each rating's
    single value replaces a chain of full outer joins (one shuffle instead of three).
    """
    cols = []
    for r in ratings:
        cols.extend(c for c in r.columns if c not in ("team_name", "season"))
    union = None
    for r in ratings:
        r = r.select("team_name", "season", *[
            (F.col(c) if c in r.columns else F.lit(None).cast("double")).alias(c) for c in cols
        ])
        union = r if union is None else union.unionByName(r)
    return union.groupBy("team_name", "season").agg(*[F.max(c).alias(c) for c in cols])


def rating_trend(ratings: DataFrame, columns: list[str] = RATING_COLUMNS) -> DataFrame:
    """Long form (team_name, season, rating, value) of the non-null rating cells."""
    return (
        ratings.unpivot(["team_name", "season"], columns, "rating", "value")
        .where(F.col("value").isNotNull())
    )
