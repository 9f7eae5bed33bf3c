"""The season panel as it stood in earlier years, before later exports restated it.

Two times matter: the season a row is about, and the calendar year in which its export was taken. All exports
taken in one year make an edition of the seasons they hold. Each export row counts in every edition from its own
year until the next export of the same player-season. Ratings and panel are then built once, over
(season, edition) in place of the season, whatever the number of signing years that look back on them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators import opposition as O
from panelspark.operators import panel as P
from panelspark.operators import ratings as R
from panelspark.operators.snapshots import latest_exports, with_season

# A season and its edition as one number, which every operator keyed by season takes.
EDITIONS = 10_000
FAR = 9999


def as_one(season: Column | str, edition: Column | str) -> Column:
    return (F.col(season) if isinstance(season, str) else season) * EDITIONS + (F.col(edition) if isinstance(edition, str) else edition)


def taken(exports: DataFrame, stem: str) -> DataFrame:
    """Usable export rows with their season and ``taken``, the calendar year (UTC) of the export."""
    rows = with_season(exports, stem).where("season is not null and player_id is not null and pulled_at is not null")
    return rows.drop("source_file").withColumn("taken", F.year(F.to_utc_timestamp("pulled_at", F.current_timezone())))


def season_editions(families: list[DataFrame]) -> DataFrame:
    """(season, edition, until): the years in which any export of a season was taken, each valid up to ``until``."""
    years = reduce(DataFrame.union, [rows.select("season", F.col("taken").alias("edition")).distinct() for rows in families]).distinct()
    later = F.lead("edition").over(Window.partitionBy("season").orderBy("edition"))
    return years.withColumn("until", F.coalesce(later - 1, F.lit(FAR)))


def rows_by_edition(rows: DataFrame, editions: DataFrame) -> DataFrame:
    """The rows that were current in each edition, their ``season`` being season and edition as one number."""
    newest = latest_exports(rows, ("player_id", "season", "taken"))
    after = Window.partitionBy("player_id", "season").orderBy("taken").rangeBetween(1, Window.unboundedFollowing)
    spans = newest.withColumn("_next", F.coalesce(F.min("taken").over(after), F.lit(FAR + 1)))
    # At most one row for each season and year in which exports were taken.
    valid = spans.join(F.broadcast(editions.select("season", "edition")), "season").where("edition >= taken and edition < _next")
    return valid.withColumn("season", as_one("season", "edition")).drop("edition", "taken", "_next", "pulled_at")


def panel_by_edition(rushing: DataFrame, passing: DataFrame, blocking: DataFrame, defense: DataFrame, schedules: DataFrame) -> DataFrame:
    """The enriched panel of every edition: its columns and ``edition``, ``until`` and ``rated_since``.

    The arguments are what ``taken`` returns. Opposition counts for teams with a run-defence rating in any season
    known by then, so ``run_def_score`` holds for signing years from ``rated_since`` on.
    """
    editions = season_editions([rushing, passing, blocking, defense])
    ratings = R.defense_rating(rows_by_edition(defense, editions))
    games = O.recode_schedule(schedules).where(F.col("season").between(O.FIRST_SEASON, O.LAST_SEASON))
    games = games.join(F.broadcast(editions.select("season", "edition")), "season").withColumn("season", as_one("season", "edition"))
    sides = O.game_sides(games)
    since = ratings.groupBy("team_name").agg(F.min(F.col("season") % EDITIONS).alias("rated_since"))
    cells = sides.select("season", "team_name").distinct()
    opposition = O.opposition_score(O.side_counts(cells, O.opponent_ratings(sides, ratings))).join(since, "team_name")
    context = R.combine_ratings(R.blocking_rating(rows_by_edition(blocking, editions)), R.leader_pass_rating(rows_by_edition(passing, editions)), opposition)
    panel = P.enriched_panel(rows_by_edition(rushing, editions), context, context=[*P.CONTEXT_RATINGS, "rated_since"])
    panel = panel.withColumn("edition", F.col("season") % EDITIONS).withColumn("season", F.floor(F.col("season") / EDITIONS).cast("int"))
    return panel.join(F.broadcast(editions), ["season", "edition"])


def known_seasons(contracts: DataFrame, panel: DataFrame) -> DataFrame:
    """Each contract with the earlier seasons of its player's name, as known in its signing year."""
    rows = panel.withColumnRenamed("player", "_name")
    signed = F.col("year_signed")
    found = contracts.join(rows, (F.col("player") == F.col("_name")) & (F.col("season") < signed) & (F.col("edition") <= signed) & (signed <= F.col("until")))
    return found.withColumn("run_def_score", F.when(F.col("rated_since") <= signed, F.col("run_def_score"))).drop("_name")
