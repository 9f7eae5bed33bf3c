"""Jobs that load and audit the yearly statistics exports.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet file per input table,
and returns a DataFrame. Jobs that publish a table write it under ``output_root(spark)`` and return
the table as read back from its committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import approx as A
from panelspark.operators import panel as P
from panelspark.operators import snapshots as S
from panelspark.plans import sqltext as Q
from panelspark.plans.common import Inputs
from panelspark.sources.exports import read_exports
from panelspark.sources.publish import publish, read_latest
from panelspark.sources.tables import STAT_FAMILIES, STEMS, schema_of
from panelspark.session import output_root


def clean_family(spark: SparkSession, tables_dir: str, family: str = "rushing_summary", out_dir: str | None = None) -> DataFrame:
    """Ingest one statistics family: quarantine rejected rows with a reason, publish the current
    rows as a table partitioned by season, and return the published rows."""
    inputs = Inputs(spark, tables_dir)
    raw = inputs.raw(family)
    stem = STEMS[family]
    root = out_dir or f"{output_root(spark)}/clean"
    publish(S.quarantine(raw, stem), f"{root}/{family}_quarantine")
    publish(S.current_rows(raw, stem), f"{root}/{family}", partition_by=["season"])
    return read_latest(spark, f"{root}/{family}")


def load_yearly_exports(spark: SparkSession, folder: str, family: str = "passing_summary") -> DataFrame:
    """A family's original numbered CSV files as one table with the season of each row; nothing is cleaned."""
    return S.with_season(read_exports(spark, folder, STEMS[family], schema_of(family)), STEMS[family])


def snapshot_ingest(spark: SparkSession, tables_dir: str, family: str = "rushing_summary") -> DataFrame:
    """Clean player-seasons of a family (latest export per player-season), published by season."""
    clean = clean_family(spark, tables_dir, family)
    return clean.select("player", "player_id", "position", "team_name", "season", "pulled_at")


SNAPSHOT_INGEST_SQL = (
    f"SELECT player, player_id, position, team_name, season, pulled_at FROM {Q.current_sql('rushing_summary')}"
)


def season_from_file(spark: SparkSession, tables_dir: str, family: str = "rushing_summary") -> DataFrame:
    """Every raw row of a family tagged with the season of its export file (null if unreadable)."""
    raw = Inputs(spark, tables_dir).raw(family)
    return S.with_season(raw, STEMS[family]).select("player_id", "source_file", "pulled_at", "season")


SEASON_FROM_FILE_SQL = f"SELECT player_id, source_file, pulled_at, season FROM {Q.tagged_sql('rushing_summary')}"


def stacked_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four families' raw rows in one table by column name, with family and season."""
    inputs = Inputs(spark, tables_dir)
    frames = {f: S.with_season(inputs.raw(f), STEMS[f]) for f in STAT_FAMILIES}
    return S.stack_families(frames).select(
        "family", "player_id", "season", "team_name", "player_game_count", "grades_offense"
    )


STACKED_FAMILIES_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS family, player_id, season, team_name, player_game_count, "
    + ("CAST(grades_offense AS DOUBLE)" if f != "run_defense_summary" else "CAST(NULL AS DOUBLE)")
    + f" AS grades_offense FROM {Q.tagged_sql(f)}"
    for f in STAT_FAMILIES
)


def restatement_audit(spark: SparkSession, tables_dir: str, family: str = "rushing_summary") -> DataFrame:
    """Player-seasons of a family exported more than once, and whether the last export changed."""
    return S.restatements(Inputs(spark, tables_dir).raw(family), STEMS[family])


def _restatement_sql(family: str) -> str:
    tagged = f"(SELECT DISTINCT * EXCLUDE (source_file) FROM {Q.tagged_sql(family)} WHERE season IS NOT NULL)"
    keys = (
        f"(SELECT player_id, season, count(DISTINCT pulled_at) AS exports, min(pulled_at) AS first_pulled_at, "
        f"max(pulled_at) AS last_pulled_at FROM {tagged} GROUP BY 1, 2 HAVING count(DISTINCT pulled_at) > 1)"
    )
    first = f"(SELECT t.* EXCLUDE (pulled_at) FROM {tagged} t JOIN {keys} k ON t.player_id = k.player_id AND t.season = k.season AND t.pulled_at = k.first_pulled_at)"
    last = f"(SELECT t.* EXCLUDE (pulled_at) FROM {tagged} t JOIN {keys} k ON t.player_id = k.player_id AND t.season = k.season AND t.pulled_at = k.last_pulled_at)"
    diff = f"(SELECT DISTINCT player_id, season FROM (({first} EXCEPT {last}) UNION ALL ({last} EXCEPT {first})))"
    return (
        f"SELECT k.player_id, k.season, CAST(k.exports AS BIGINT) AS exports, k.first_pulled_at, k.last_pulled_at, "
        f"(d.player_id IS NOT NULL) AS changed FROM {keys} k LEFT JOIN {diff} d "
        f"ON d.player_id = k.player_id AND d.season = k.season"
    )


RESTATEMENT_AUDIT_SQL = _restatement_sql("rushing_summary")


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per family: rows, exact repeats, unreadable file names, restated player-seasons
    and clean row count."""
    inputs = Inputs(spark, tables_dir)
    out = None
    for family in STAT_FAMILIES:
        line = S.quality_line(inputs.raw(family), family, STEMS[family])
        out = line if out is None else out.unionByName(line)
    return out


def _quality_sql(family: str) -> str:
    tagged = Q.tagged_sql(family)
    return (
        f"SELECT '{family}' AS family, "
        f"(SELECT count(*) FROM {family}) AS rows, "
        f"(SELECT count(*) FROM {family}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {family})) AS exact_repeats, "
        f"(SELECT count(*) FROM {tagged} WHERE season IS NULL) AS bad_file, "
        f"(SELECT count(*) FROM (SELECT player_id, season FROM {tagged} WHERE season IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT pulled_at) > 1)) AS restated, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_latest) FROM (SELECT *, max(pulled_at) OVER (PARTITION BY player_id, season) AS _latest FROM {tagged} WHERE season IS NOT NULL) WHERE pulled_at = _latest)) AS current_rows"
    )


INGEST_QUALITY_REPORT_SQL = " UNION ALL ".join(_quality_sql(f) for f in STAT_FAMILIES)


def halfback_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rushing player-seasons of halfbacks (position exactly 'HB')."""
    cur = Inputs(spark, tables_dir).current("rushing_summary")
    return P.filter_position(cur).select("player_id", "season", "player", "team_name", "attempts", "yards")


HALFBACK_SEASONS_SQL = (
    f"SELECT player_id, season, player, team_name, attempts, yards FROM {Q.current_sql('rushing_summary')} WHERE position = 'HB'"
)


def qualified_rushing_seasons(spark: SparkSession, tables_dir: str, threshold: int = P.MIN_ATTEMPTS) -> DataFrame:
    """Current rushing player-seasons of any position with attempts strictly above ``threshold``."""
    cur = Inputs(spark, tables_dir).current("rushing_summary")
    return P.filter_min_volume(cur, threshold).select("player_id", "season", "position", "attempts")


QUALIFIED_RUSHING_SEASONS_SQL = (
    f"SELECT player_id, season, position, attempts FROM {Q.current_sql('rushing_summary')} WHERE attempts > 17"
)


def drop_grade_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rushing rows without any column whose name starts with 'grade' (any case)."""
    cur = Inputs(spark, tables_dir).current("rushing_summary")
    kept = P.drop_by_prefix(cur, "grade")
    return kept.select("player_id", "attempts", "yards", "ypa")


DROP_GRADE_COLUMNS_SQL = f"SELECT player_id, attempts, yards, ypa FROM {Q.current_sql('rushing_summary')}"


def namesake_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(player, season) names carried by more than one player id in the current rushing rows."""
    return P.namesakes(Inputs(spark, tables_dir).current("rushing_summary"))


NAMESAKE_COLLISIONS_SQL = (
    f"SELECT player, season, count(DISTINCT player_id) AS ids, count(*) AS rows FROM {Q.current_sql('rushing_summary')} "
    f"GROUP BY 1, 2 HAVING count(DISTINCT player_id) > 1"
)


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (team_name, season): exact current rows and an approximate distinct player count."""
    cur = Inputs(spark, tables_dir).current("rushing_summary")
    return A.approx_distinct(cur, ["team_name", "season"], "player_id")


def approx_attempts_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per position: current rows and sketch-based median and 90th percentile of attempts."""
    cur = Inputs(spark, tables_dir).current("rushing_summary")
    return cur.groupBy("position").agg(
        F.count("*").alias("rows"),
        F.percentile_approx("attempts", F.array(F.lit(0.5), F.lit(0.9)), 10_000).alias("_q"),
    ).select(
        "position", "rows",
        F.col("_q")[0].cast("int").alias("median_attempts"),
        F.col("_q")[1].cast("int").alias("p90_attempts"),
    )
