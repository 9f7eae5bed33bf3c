"""Jobs that rate teams per season and score the opposition they faced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.codes import DEFENSE_CODES, FAMILY_CODES, OFFENSE_CODES, SCHEDULE_CODES, recode, sql_recode
from panelspark.operators import opposition as O
from panelspark.operators import ratings as R
from panelspark.plans import sqltext as Q
from panelspark.plans.common import Inputs
from panelspark.session import output_root
from panelspark.sources.publish import publish, read_latest
from panelspark.sources.tables import STAT_FAMILIES


def defense_team_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snap-weighted run-defence grade per (team_name, season)."""
    return Inputs(spark, tables_dir).defense_rating


DEFENSE_TEAM_RATING_SQL = f"SELECT * FROM {Q.defense_rating_sql()}"


def blocking_team_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games-weighted run-block grade per (team_name, season)."""
    return Inputs(spark, tables_dir).blocking_rating


BLOCKING_TEAM_RATING_SQL = f"SELECT * FROM {Q.blocking_rating_sql()}"


def leader_pass_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade of each team-season's highest-volume passer(s), tied leaders averaged by games."""
    return Inputs(spark, tables_dir).leader_rating


LEADER_PASS_RATING_SQL = f"SELECT * FROM {Q.leader_rating_sql()}"


def team_season_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passer tied for most aimed passes on each team and season."""
    cur = Inputs(spark, tables_dir).current("passing_summary")
    return R.season_leaders(cur).select(
        "team_name", "season", "player_id", "player", "aimed_passes", "grades_pass", "player_game_count"
    )


TEAM_SEASON_LEADERS_SQL = (
    f"SELECT team_name, season, player_id, player, aimed_passes, grades_pass, player_game_count FROM {Q.leaders_sql()}"
)


def rating_inputs_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and weight behind each team-season's ratings."""
    inputs = Inputs(spark, tables_dir)
    return R.rating_inputs(
        inputs.current("run_defense_summary"), inputs.current("run_blocking"), inputs.current("passing_summary")
    )


def _inputs_sql() -> str:
    d = (
        f"SELECT {sql_recode('team_name', DEFENSE_CODES)} AS team_name, season, "
        f"CAST(count(*) FILTER (WHERE grades_run_defense IS NOT NULL AND NOT isnan(grades_run_defense)) AS BIGINT) AS defenders, "
        f"CAST(sum(snap_counts_run) FILTER (WHERE grades_run_defense IS NOT NULL AND NOT isnan(grades_run_defense)) AS BIGINT) AS def_weight "
        f"FROM {Q.current_sql('run_defense_summary')} GROUP BY 1, 2"
    )
    b = (
        f"SELECT {sql_recode('team_name', OFFENSE_CODES)} AS team_name, season, "
        f"CAST(count(*) FILTER (WHERE grades_run_block IS NOT NULL AND NOT isnan(grades_run_block)) AS BIGINT) AS blockers, "
        f"CAST(sum(player_game_count) FILTER (WHERE grades_run_block IS NOT NULL AND NOT isnan(grades_run_block)) AS BIGINT) AS block_weight "
        f"FROM {Q.current_sql('run_blocking')} GROUP BY 1, 2"
    )
    p = (
        f"SELECT {sql_recode('team_name', OFFENSE_CODES)} AS team_name, season, CAST(count(*) AS BIGINT) AS passers "
        f"FROM {Q.current_sql('passing_summary')} GROUP BY 1, 2"
    )
    keys = f"SELECT team_name, season FROM ({d}) UNION SELECT team_name, season FROM ({b}) UNION SELECT team_name, season FROM ({p})"
    return (
        f"SELECT k.team_name, k.season, coalesce(d.defenders, 0) AS defenders, d.def_weight, "
        f"coalesce(b.blockers, 0) AS blockers, b.block_weight, coalesce(p.passers, 0) AS passers "
        f"FROM ({keys}) k LEFT JOIN ({d}) d USING (team_name, season) LEFT JOIN ({b}) b USING (team_name, season) "
        f"LEFT JOIN ({p}) p USING (team_name, season)"
    )


RATING_INPUTS_SUMMARY_SQL = _inputs_sql()


def opposition_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grid cell, the run defences faced: side means blended by game counts."""
    return Inputs(spark, tables_dir).opposition


OPPOSITION_STRENGTH_SQL = f"SELECT * FROM {Q.opposition_sql()}"


def team_season_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every season 2013-2023 for every team with a run-defence rating."""
    return O.team_season_grid(Inputs(spark, tables_dir).defense_rating)


TEAM_SEASON_GRID_SQL = f"SELECT * FROM {Q.grid_sql()}"


def team_game_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each grid cell's games by side with the opponent; cells without games keep a null row."""
    inputs = Inputs(spark, tables_dir)
    grid = O.team_season_grid(inputs.defense_rating)
    return O.team_game_sides(grid, O.recode_schedule(inputs.schedules))


TEAM_GAME_SIDES_SQL = f"SELECT * FROM {Q.sides_sql()}"


def opponent_defense_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team-game side with the opponent's same-season run-defence rating."""
    inputs = Inputs(spark, tables_dir)
    grid = O.team_season_grid(inputs.defense_rating)
    sides = O.team_game_sides(grid, O.recode_schedule(inputs.schedules))
    return O.opponent_ratings(sides, inputs.defense_rating)


OPPONENT_DEFENSE_RATINGS_SQL = f"SELECT * FROM {Q.opponent_ratings_sql()}"


def home_away_game_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home and away games per grid cell (zero included) and the rated-opponent mean per side."""
    inputs = Inputs(spark, tables_dir)
    grid = O.team_season_grid(inputs.defense_rating)
    sides = O.team_game_sides(grid, O.recode_schedule(inputs.schedules))
    return O.side_counts(grid, O.opponent_ratings(sides, inputs.defense_rating))


HOME_AWAY_GAME_COUNTS_SQL = f"SELECT * FROM {Q.side_counts_sql()}"


def team_code_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedules with league team codes converted to the statistics vendor's codes."""
    games = O.recode_schedule(Inputs(spark, tables_dir).schedules)
    return games.select("game_id", "season", "game_type", "week", "home_team", "away_team", "home_score", "away_score")


TEAM_CODE_NORMALIZE_SQL = (
    f"SELECT game_id, season, game_type, week, home_team, away_team, home_score, away_score FROM {Q.schedule_recoded_sql()}"
)


def schedule_season_range(spark: SparkSession, tables_dir: str, lo: int = O.FIRST_SEASON, hi: int = O.LAST_SEASON) -> DataFrame:
    """Games of seasons lo..hi with recoded team codes."""
    games = O.season_range(Inputs(spark, tables_dir).schedules, lo, hi)
    return games.select("game_id", "season", "game_type", "week", "home_team", "away_team")


SCHEDULE_SEASON_RANGE_SQL = (
    f"SELECT game_id, season, game_type, week, home_team, away_team FROM {Q.schedule_recoded_sql()} "
    f"WHERE season BETWEEN 2013 AND 2023"
)


def team_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics team codes (after recoding) that match no scheduled team that season."""
    inputs = Inputs(spark, tables_dir)
    games = O.recode_schedule(inputs.schedules)
    scheduled = (
        games.select("season", F.explode(F.array("home_team", "away_team")).alias("team_name"))
        .where(F.col("team_name").isNotNull())
        .distinct()
    )
    out = None
    for family in STAT_FAMILIES:
        cur = recode(inputs.current(family), FAMILY_CODES[family], ["team_name"])
        counts = cur.groupBy("season", "team_name").agg(F.count("*").alias("rows"))
        missing = counts.join(scheduled, ["season", "team_name"], "left_anti").select(
            F.lit(family).alias("family"), "season", "team_name", "rows"
        )
        out = missing if out is None else out.unionByName(missing)
    return out


def _audit_sql() -> str:
    games = Q.schedule_recoded_sql()
    scheduled = f"(SELECT season, home_team AS team_name FROM {games} UNION SELECT season, away_team FROM {games})"
    parts = []
    for family in STAT_FAMILIES:
        parts.append(
            f"SELECT '{family}' AS family, season, team_name, count(*) AS rows FROM "
            f"(SELECT season, {sql_recode('team_name', FAMILY_CODES[family])} AS team_name FROM {Q.current_sql(family)}) c "
            f"WHERE NOT EXISTS (SELECT 1 FROM {scheduled} s WHERE s.season = c.season AND s.team_name = c.team_name) "
            f"GROUP BY 1, 2, 3"
        )
    return " UNION ALL ".join(parts)


TEAM_CODE_AUDIT_SQL = _audit_sql()


def team_season_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four team-season ratings in one table, published partitioned by season."""
    table = Inputs(spark, tables_dir).team_ratings
    root = f"{output_root(spark)}/team_season_ratings"
    publish(table, root, partition_by=["season"])
    return read_latest(spark, root).select("team_name", "season", *R.RATING_COLUMNS)


TEAM_SEASON_RATINGS_SQL = f"SELECT * FROM {Q.team_ratings_sql()}"


def team_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long (team_name, season, rating, value) series of the non-null ratings."""
    return R.rating_trend(Inputs(spark, tables_dir).team_ratings)


TEAM_RATING_TREND_SQL = (
    f"SELECT team_name, season, rating, value FROM (UNPIVOT {Q.team_ratings_sql()} "
    f"ON run_def_grade, run_block_grade, pass_grade, run_def_score INTO NAME rating VALUE value) WHERE value IS NOT NULL"
)


def rated_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct teams each rating sees and distinct panel player names, by kind."""
    inputs = Inputs(spark, tables_dir)
    parts = [
        inputs.defense_rating.select(F.lit("defense_team").alias("kind"), F.col("team_name").alias("value")),
        inputs.blocking_rating.select(F.lit("block_team").alias("kind"), F.col("team_name").alias("value")),
        inputs.leader_rating.select(F.lit("pass_team").alias("kind"), F.col("team_name").alias("value")),
        inputs.panel.select(F.lit("panel_player").alias("kind"), F.col("player").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull()).distinct()


def _rated_teams_sql() -> str:
    from panelspark.operators.panel import PANEL_MEASURES

    return (
        f"SELECT DISTINCT 'defense_team' AS kind, team_name AS value FROM {Q.defense_rating_sql()} WHERE team_name IS NOT NULL "
        f"UNION SELECT DISTINCT 'block_team', team_name FROM {Q.blocking_rating_sql()} WHERE team_name IS NOT NULL "
        f"UNION SELECT DISTINCT 'pass_team', team_name FROM {Q.leader_rating_sql()} WHERE team_name IS NOT NULL "
        f"UNION SELECT DISTINCT 'panel_player', player FROM {Q.panel_sql(PANEL_MEASURES)} WHERE player IS NOT NULL"
    )


RATED_TEAMS_SQL = _rated_teams_sql()
