"""Point-in-time history of each contract: the panel seasons of its player before signing.

History is keyed by player name, as the contracts table carries no statistics id. The join is an
equi-join on the name with the residual condition ``season < year_signed``, so only earlier
seasons are ever attached and later data cannot leak into a contract's features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEST_FIELDS = ["season", "player_id", "attempts", "yards", "pass_grade", "run_block_grade", "run_def_score"]


def prior_seasons(contracts: DataFrame, panel: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every (contract, panel season) pair with the same name and season < year_signed.

    ``offset`` = season - year_signed is the (negative) calendar distance; skipped seasons leave
    gaps rather than being closed up.
    """
    p = panel.select(*(keep or panel.columns))
    p = p.withColumnRenamed("player", "_hp")
    joined = contracts.join(
        p, (contracts["player"] == p["_hp"]) & (p["season"] < contracts["year_signed"]), "inner"
    ).drop("_hp")
    return joined.withColumn("offset", (F.col("season") - F.col("year_signed")).cast("int"))


def history_counts(contracts: DataFrame, panel: DataFrame) -> DataFrame:
    """Per contract: number, first and last of its earlier panel seasons (contracts without any
    are dropped)."""
    cols = contracts.columns
    joined = prior_seasons(contracts, panel, ["player", "season"])
    return joined.groupBy(*cols).agg(
        F.count("*").alias("prior_seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )


def history_summary(contracts: DataFrame, panel: DataFrame) -> DataFrame:
    """Per contract: earlier panel rows and seasons, span, mean attempts and mean pass grade.

    A left join keeps contracts without history (counts 0, other values null).
    """
    cols = contracts.columns
    p = panel.select(F.col("player").alias("_hp"), "season", "attempts", "pass_grade")
    joined = contracts.join(
        p, (contracts["player"] == p["_hp"]) & (p["season"] < contracts["year_signed"]), "left"
    )
    return joined.groupBy(*cols).agg(
        F.count("_hp").alias("history_rows"),
        F.count_distinct("season").alias("history_seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.avg("attempts").alias("mean_attempts"),
        F.avg(F.nanvl("pass_grade", F.lit(None).cast("double"))).alias("mean_pass_grade"),
    )


def nest_history(panel: DataFrame, fields: list[str] = NEST_FIELDS) -> DataFrame:
    """One row per player name with its panel seasons as a season-ordered array of structs.

    A name's history is bounded by seasons x namesakes, so the collected cell stays small.
    """
    return panel.groupBy("player").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("history")
    ).select("player", F.size("history").cast("int").alias("seasons"), "history")


def one_season_per_name(panel: DataFrame) -> DataFrame:
    """Among namesakes sharing a season keep the row with more attempts, then smaller player_id."""
    w = Window.partitionBy("player", "season").orderBy(
        F.col("attempts").desc_nulls_last(), F.col("player_id").asc_nulls_last()
    )
    return panel.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def history_seasons(contracts: DataFrame, panel: DataFrame) -> DataFrame:
    """Distinct seasons found in any contract's retained history, ascending."""
    return prior_seasons(contracts.select("player", "year_signed"), panel, ["player", "season"]).select("season").distinct()
