"""Pieces of the SQL statements that state what several jobs return.

The SQL runs on any engine with window functions and regular expressions over the input
tables registered as views under their own names; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

import re

from panelspark.functions.codes import DEFENSE_CODES, OFFENSE_CODES, SCHEDULE_CODES, sql_recode
from panelspark.functions.stats import sql_weighted_mean
from panelspark.sources.tables import STEMS


def season_sql(stem: str, col: str = "source_file") -> str:
    pat = "^" + re.escape(stem) + r" \((10|[1-9])\)\.csv$"
    return (
        f"(CASE WHEN {col} = '{stem}.csv' THEN 2023 "
        f"WHEN regexp_matches({col}, '{pat}') THEN 2023 - CAST(regexp_extract({col}, '{pat}', 1) AS INTEGER) END)"
    )


def tagged_sql(family: str) -> str:
    """All rows of a family with their season (null for an unreadable file name)."""
    return f"(SELECT *, CAST({season_sql(STEMS[family])} AS INTEGER) AS season FROM {family})"


def current_sql(family: str) -> str:
    """Current rows of a family, without source_file."""
    return (
        "(SELECT DISTINCT * EXCLUDE (_latest) FROM ("
        "SELECT *, max(pulled_at) OVER (PARTITION BY player_id, season) AS _latest FROM ("
        f"SELECT * EXCLUDE (source_file) FROM {tagged_sql(family)} "
        "WHERE season IS NOT NULL AND player_id IS NOT NULL)) WHERE pulled_at = _latest)"
    )


def defense_rating_sql() -> str:
    return (
        f"(SELECT {sql_recode('team_name', DEFENSE_CODES)} AS team_name, season, "
        f"{sql_weighted_mean('grades_run_defense', 'snap_counts_run')} AS run_def_grade "
        f"FROM {current_sql('run_defense_summary')} GROUP BY 1, 2)"
    )


def blocking_rating_sql() -> str:
    return (
        f"(SELECT {sql_recode('team_name', OFFENSE_CODES)} AS team_name, season, "
        f"{sql_weighted_mean('grades_run_block', 'player_game_count')} AS run_block_grade "
        f"FROM {current_sql('run_blocking')} GROUP BY 1, 2)"
    )


def leaders_sql() -> str:
    return (
        f"(SELECT * FROM (SELECT *, max(aimed_passes) OVER (PARTITION BY team_name, season) AS _most "
        f"FROM (SELECT * REPLACE ({sql_recode('team_name', OFFENSE_CODES)} AS team_name) "
        f"FROM {current_sql('passing_summary')})) WHERE aimed_passes = _most)"
    )


def leader_rating_sql() -> str:
    present = (
        f"(SELECT DISTINCT {sql_recode('team_name', OFFENSE_CODES)} AS team_name, season "
        f"FROM {current_sql('passing_summary')})"
    )
    rated = (
        f"(SELECT team_name, season, {sql_weighted_mean('grades_pass', 'player_game_count')} AS pass_grade "
        f"FROM {leaders_sql()} GROUP BY 1, 2)"
    )
    return f"(SELECT p.team_name, p.season, r.pass_grade FROM {present} p LEFT JOIN {rated} r USING (team_name, season))"


def schedule_recoded_sql() -> str:
    return (
        f"(SELECT * REPLACE ({sql_recode('home_team', SCHEDULE_CODES)} AS home_team, "
        f"{sql_recode('away_team', SCHEDULE_CODES)} AS away_team) FROM schedules)"
    )


def grid_sql() -> str:
    return (
        f"(SELECT CAST(s.season AS INTEGER) AS season, t.team_name FROM "
        f"(SELECT DISTINCT team_name FROM {defense_rating_sql()} WHERE team_name IS NOT NULL) t, "
        f"(SELECT unnest(range(2013, 2024)) AS season) s)"
    )


def sides_sql() -> str:
    games = schedule_recoded_sql()
    sides = (
        f"(SELECT season, home_team AS team_name, 'home' AS side, game_id, away_team AS opponent FROM {games} "
        f"UNION ALL SELECT season, away_team, 'away', game_id, home_team FROM {games})"
    )
    return (
        f"(SELECT g.season, g.team_name, s.side, s.game_id, s.opponent FROM {grid_sql()} g "
        f"LEFT JOIN {sides} s ON s.season = g.season AND s.team_name = g.team_name)"
    )


def opponent_ratings_sql() -> str:
    return (
        f"(SELECT s.season, s.team_name, s.side, s.game_id, s.opponent, r.run_def_grade AS opponent_rating "
        f"FROM {sides_sql()} s LEFT JOIN {defense_rating_sql()} r ON r.team_name = s.opponent AND r.season = s.season "
        f"WHERE s.game_id IS NOT NULL)"
    )


def side_counts_sql() -> str:
    per_cell = (
        f"(SELECT season, team_name, count(*) FILTER (WHERE side = 'home') AS home_games, "
        f"count(*) FILTER (WHERE side = 'away') AS away_games, "
        f"avg(opponent_rating) FILTER (WHERE side = 'home') AS home_mean, "
        f"avg(opponent_rating) FILTER (WHERE side = 'away') AS away_mean "
        f"FROM {opponent_ratings_sql()} GROUP BY 1, 2)"
    )
    return (
        f"(SELECT g.season, g.team_name, CAST(coalesce(c.home_games, 0) AS BIGINT) AS home_games, "
        f"CAST(coalesce(c.away_games, 0) AS BIGINT) AS away_games, c.home_mean, c.away_mean "
        f"FROM {grid_sql()} g LEFT JOIN {per_cell} c USING (season, team_name))"
    )


def opposition_sql() -> str:
    return (
        f"(SELECT season, team_name, CASE WHEN home_mean IS NULL OR away_mean IS NULL OR home_games + away_games = 0 "
        f"THEN NULL ELSE (home_mean * home_games + away_mean * away_games) / (home_games + away_games) END AS run_def_score "
        f"FROM {side_counts_sql()})"
    )


def team_ratings_sql() -> str:
    keys = (
        f"(SELECT team_name, season FROM {defense_rating_sql()} UNION SELECT team_name, season FROM {blocking_rating_sql()} "
        f"UNION SELECT team_name, season FROM {leader_rating_sql()} UNION SELECT team_name, season FROM {opposition_sql()})"
    )
    return (
        f"(SELECT k.team_name, k.season, d.run_def_grade, b.run_block_grade, p.pass_grade, o.run_def_score "
        f"FROM {keys} k LEFT JOIN {defense_rating_sql()} d USING (team_name, season) "
        f"LEFT JOIN {blocking_rating_sql()} b USING (team_name, season) "
        f"LEFT JOIN {leader_rating_sql()} p USING (team_name, season) "
        f"LEFT JOIN {opposition_sql()} o USING (team_name, season))"
    )


def panel_sql(measures: list[str]) -> str:
    """The enriched halfback panel."""
    cols = ", ".join(f"r.{m}" for m in measures)
    rush = (
        f"(SELECT * REPLACE ({sql_recode('team_name', OFFENSE_CODES)} AS team_name) FROM {current_sql('rushing_summary')} "
        f"WHERE position = 'HB' AND attempts > 17)"
    )
    return (
        f"(SELECT r.player, r.player_id, r.season, {cols}, p.pass_grade, b.run_block_grade, o.run_def_score "
        f"FROM {rush} r LEFT JOIN {leader_rating_sql()} p ON p.team_name = r.team_name AND p.season = r.season "
        f"LEFT JOIN {blocking_rating_sql()} b ON b.team_name = r.team_name AND b.season = r.season "
        f"LEFT JOIN {opposition_sql()} o ON o.team_name = r.team_name AND o.season = r.season)"
    )


def distinct_contracts_sql() -> str:
    return "(SELECT DISTINCT * FROM player_contracts)"


def rb_median_sql() -> str:
    return (
        f"(SELECT quantile_cont(apy_cap_pct, 0.5) AS m FROM {distinct_contracts_sql()} "
        f"WHERE position = 'RB' AND apy_cap_pct IS NOT NULL AND NOT isnan(apy_cap_pct))"
    )


def top_names_sql() -> str:
    return (
        f"(SELECT DISTINCT player FROM {distinct_contracts_sql()}, {rb_median_sql()} mm "
        f"WHERE position = 'RB' AND player IS NOT NULL AND apy_cap_pct IS NOT NULL AND NOT isnan(apy_cap_pct) "
        f"AND apy_cap_pct > mm.m)"
    )


def cohort_sql(measures: list[str]) -> str:
    return (
        f"(SELECT * FROM {distinct_contracts_sql()} WHERE player IN {top_names_sql()} "
        f"AND player IN (SELECT player FROM {panel_sql(measures)}))"
    )
