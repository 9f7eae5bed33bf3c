"""Shared inputs of the jobs: the raw tables and everything derived from them, built lazily.

One ``Inputs`` object belongs to one job. Its properties are lazy DataFrames; a job that uses the
same derived table twice gets the same plan twice, and Spark reuses the shuffle output of
identical sub-plans within one query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import contracts as C
from panelspark.operators import opposition as O
from panelspark.operators import panel as P
from panelspark.operators import ratings as R
from panelspark.operators.contracts import dedup_per_year
from panelspark.operators.lags import lag_feature_table
from panelspark.operators.snapshots import current_rows
from panelspark.sources.tables import STEMS, read_table


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Inputs:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, name: str, required: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name, required)

    def current(self, family: str) -> DataFrame:
        return current_rows(self.raw(family), STEMS[family])

    @cached_property
    def schedules(self) -> DataFrame:
        return self.raw("schedules")

    @cached_property
    def contracts(self) -> DataFrame:
        return self.raw("player_contracts")

    @cached_property
    def defense_rating(self) -> DataFrame:
        return R.defense_rating(self.current("run_defense_summary"))

    @cached_property
    def blocking_rating(self) -> DataFrame:
        return R.blocking_rating(self.current("run_blocking"))

    @cached_property
    def leader_rating(self) -> DataFrame:
        return R.leader_pass_rating(self.current("passing_summary"))

    @cached_property
    def opposition(self) -> DataFrame:
        return O.opposition_strength(self.defense_rating, self.schedules)

    @cached_property
    def team_ratings(self) -> DataFrame:
        """All four ratings in one row per (team_name, season)."""
        return R.combine_ratings(
            self.defense_rating, self.blocking_rating, self.leader_rating, self.opposition
        ).select("team_name", "season", *R.RATING_COLUMNS)

    @cached_property
    def panel(self) -> DataFrame:
        context = R.combine_ratings(self.blocking_rating, self.leader_rating, self.opposition)
        return P.enriched_panel(self.current("rushing_summary"), context)

    @cached_property
    def cohort(self) -> DataFrame:
        return C.cohort(self.contracts, self.panel)

    def keep(self, folder: str) -> "Inputs":
        """Write the panel and the cohort under ``folder`` and read them from there, for jobs that use them several times."""
        self.panel = stored(self.panel, f"{folder}/panel")
        self.cohort = stored(self.cohort.select(*C.COHORT_COLUMNS), f"{folder}/cohort")
        return self

    def lag_table(self, holdout_players: list[str] | None = None) -> DataFrame:
        names = default_holdout(self) if holdout_players is None else holdout_players
        return lag_feature_table(self.cohort, self.panel, names)


def default_holdout(inputs: Inputs) -> list[str]:
    """Name held out when a job is given none: the player of the highest-labelled cohort
    contract in the latest signing year that has earlier history (one value to the driver).

    Only whether a contract has an earlier panel season matters here, so a semi join answers it
    without building the wide table.
    """
    contracts = dedup_per_year(inputs.cohort).select("player", "year_signed", "apy_cap_pct")
    seasons = inputs.panel.select(F.col("player").alias("_hp"), "season")
    table = contracts.join(
        seasons, (contracts["player"] == seasons["_hp"]) & (seasons["season"] < contracts["year_signed"]), "left_semi"
    )
    latest = table.agg(F.max("year_signed").alias("y"))
    row = (
        table.join(latest, table["year_signed"] == latest["y"])
        .where(F.col("apy_cap_pct").isNotNull() & ~F.isnan("apy_cap_pct"))
        .orderBy(F.col("apy_cap_pct").desc(), F.col("player"))
        .select("player")
        .first()
    )
    return [row["player"]] if row else []
