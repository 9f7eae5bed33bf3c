"""Yearly export files -> clean player-season tables.

Every statistics row carries the export file it came from (``source_file``) and when that export
was taken (``pulled_at``). The season is encoded in the file name: ``<stem>.csv`` is the latest
season and ``<stem> (k).csv`` is k seasons earlier. A player-season can be exported again later
with restated values; only rows carrying the latest ``pulled_at`` of their (player_id, season)
are current, and exact repeats count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATEST_SEASON = 2023
MAX_BACK = 10  # '<stem> (k).csv' for k = 1..10


def _file_pattern(stem: str) -> str:
    # Java regex; \Q..\E quotes the stem so characters like '(' or '.' in it match literally.
    return "^\\Q" + stem + "\\E(?: \\((10|[1-9])\\))?\\.csv\\z"


def season_col(source_file: Column | str, stem: str, latest: int = LATEST_SEASON) -> Column:
    """Season an export file stands for, or null for a name outside the stem's pattern."""
    sf = F.col(source_file) if isinstance(source_file, str) else source_file
    pattern = _file_pattern(stem)
    back = F.regexp_extract(sf, pattern, 1)
    return (
        F.when(~sf.rlike(pattern) | sf.isNull(), F.lit(None).cast("int"))
        .when(back == "", F.lit(latest))
        .otherwise(F.lit(latest) - back.cast("int"))
        .cast("int")
    )


def with_season(df: DataFrame, stem: str, latest: int = LATEST_SEASON) -> DataFrame:
    """Tag every row with its season (null when the file name is unreadable); keeps all rows."""
    return df.withColumn("season", season_col("source_file", stem, latest))


def reject_reason(df: DataFrame) -> Column:
    """Why a season-tagged row cannot enter the clean table, or null when it can."""
    return (
        F.when(F.col("season").isNull(), F.lit("unreadable source_file"))
        .when(F.col("player_id").isNull(), F.lit("null player_id"))
    )


def quarantine(df: DataFrame, stem: str, latest: int = LATEST_SEASON) -> DataFrame:
    """Rows rejected on ingest, with a ``reason`` column."""
    tagged = with_season(df, stem, latest)
    return tagged.withColumn("reason", reject_reason(tagged)).where(F.col("reason").isNotNull())


def latest_exports(tagged: DataFrame, keys: tuple[str, ...] = ("player_id", "season")) -> DataFrame:
    """Keep rows carrying the latest ``pulled_at`` of their key, then drop exact repeats.

    One shuffle: the window hash-partitions by (player_id, season), which already satisfies the
    clustering the following de-duplication needs (its keys include both columns), so Spark does
    not shuffle again. Groups are one player-season's exports, small whatever the table size;
    the team-level hot keys never become a partitioning key here.
    """
    w = Window.partitionBy(*keys)
    latest = (
        tagged.withColumn("_latest", F.max("pulled_at").over(w))
        .where(F.col("pulled_at") == F.col("_latest"))
        .drop("_latest")
    )
    return latest.dropDuplicates()


def current_rows(
    df: DataFrame,
    stem: str,
    latest: int = LATEST_SEASON,
    keep_source_file: bool = False,
) -> DataFrame:
    """Current rows of a statistics table with an int ``season`` column.

    Rows with an unreadable file name or a null player_id are rejected (see ``quarantine``);
    distinct rows that tie on the latest ``pulled_at`` are all kept. ``source_file`` is dropped
    unless asked for: within one player-season it is a function of the season.
    """
    tagged = with_season(df, stem, latest).where(
        F.col("season").isNotNull() & F.col("player_id").isNotNull()
    )
    if not keep_source_file:
        tagged = tagged.drop("source_file")
    return latest_exports(tagged)


def restatements(df: DataFrame, stem: str, latest: int = LATEST_SEASON) -> DataFrame:
    """Player-seasons exported more than once and whether the last export changed any value.

    ``changed`` compares the set of distinct rows (without ``pulled_at``) at the first and at the
    last export. Rows are reduced to a per-export hash-set (sum and count of distinct row hashes),
    so no group's rows are ever collected.
    """
    tagged = with_season(df, stem, latest).where(F.col("season").isNotNull())
    value_cols = [c for c in tagged.columns if c not in ("pulled_at", "source_file")]
    distinct_rows = tagged.select(*value_cols, "pulled_at").dropDuplicates()
    # The hash skips nulls, so which columns are null goes in as well.
    row_hash = F.xxhash64(*[F.col(c) for c in value_cols], *[F.col(c).isNull() for c in value_cols])
    per_export = (
        distinct_rows.withColumn("_h", row_hash)
        .groupBy("player_id", "season", "pulled_at")
        .agg(F.count("*").alias("_n"), F.sum(F.col("_h").cast("decimal(38,0)")).alias("_s"))
    )
    return (
        per_export.groupBy("player_id", "season")
        .agg(
            F.count("*").alias("exports"),
            F.min("pulled_at").alias("first_pulled_at"),
            F.max("pulled_at").alias("last_pulled_at"),
            F.min_by(F.struct("_n", "_s"), "pulled_at").alias("_first"),
            F.max_by(F.struct("_n", "_s"), "pulled_at").alias("_last"),
        )
        .where(F.col("exports") > 1)
        .select(
            "player_id", "season", "exports", "first_pulled_at", "last_pulled_at",
            (F.col("_first") != F.col("_last")).alias("changed"),
        )
    )


def stack_families(frames: dict[str, DataFrame]) -> DataFrame:
    """Union of several families by column name with a ``family`` column; absent columns null."""
    out = None
    for family, df in frames.items():
        tagged = df.withColumn("family", F.lit(family))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def quality_line(df: DataFrame, family: str, stem: str, latest: int = LATEST_SEASON) -> DataFrame:
    """One data-quality row for a family: repeats, bad file names, restatements, clean rows.

    Distinct rows are counted with their multiplicity (one shuffle on the row), per-key export
    statistics come from one aggregate on (player_id, season) joined back, and a final global
    aggregate folds everything into one row.
    """
    tagged = with_season(df, stem, latest)
    cols = tagged.columns
    distinct = tagged.groupBy(*cols).agg(F.count("*").alias("_copies"))
    per_key = (
        distinct.where(F.col("season").isNotNull())
        .groupBy("player_id", "season")
        .agg(
            F.max("pulled_at").alias("_latest"),
            F.count_distinct("pulled_at").alias("_exports"),
        )
    )
    joined = distinct.join(per_key, ["player_id", "season"], "left")
    good = F.col("season").isNotNull()
    return joined.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("_copies") - F.count("*"), F.lit(0)).alias("exact_repeats"),
        F.coalesce(F.sum(F.when(~good, F.col("_copies"))), F.lit(0)).alias("bad_file"),
        F.count_distinct(
            F.when(good & (F.col("_exports") > 1), F.struct("player_id", "season"))
        ).alias("restated"),
        F.count_if(good & (F.col("pulled_at") == F.col("_latest"))).alias("current_rows"),
    ).select(
        F.lit(family).alias("family"),
        F.col("rows").cast("bigint"),
        F.col("exact_repeats").cast("bigint"),
        F.col("bad_file").cast("bigint"),
        F.col("restated").cast("bigint"),
        F.col("current_rows").cast("bigint"),
    )
