"""Jobs that build the halfback panel, select the contract cohort and attach point-in-time history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.labels import is_valid_label
from panelspark.operators import approx as A
from panelspark.operators import contracts as C
from panelspark.operators import editions as E
from panelspark.operators import history as H
from panelspark.operators.lags import long_history
from panelspark.operators.panel import LAG_MEASURES, PANEL_MEASURES
from panelspark.plans import sqltext as Q
from panelspark.plans.common import Inputs
from panelspark.sources.tables import STAT_FAMILIES, STEMS

_PANEL = Q.panel_sql(PANEL_MEASURES)
_COHORT = Q.cohort_sql(PANEL_MEASURES)
_LABEL_OK = "(apy_cap_pct IS NOT NULL AND NOT isnan(apy_cap_pct) AND abs(apy_cap_pct) < 3.4028234663852886e38)"


def enriched_rushing_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying halfback seasons with pass, run-block and opposition ratings of their team."""
    return Inputs(spark, tables_dir).panel


ENRICHED_RUSHING_PANEL_SQL = f"SELECT * FROM {_PANEL}"


def above_median_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct running-back contracts whose cap share is strictly above the running-back median."""
    contracts = Inputs(spark, tables_dir).contracts
    return C.above_median(contracts).select("player", "otc_id", "year_signed", "team", "apy_cap_pct")


ABOVE_MEDIAN_CONTRACTS_SQL = (
    f"SELECT player, otc_id, year_signed, team, apy_cap_pct FROM {Q.distinct_contracts_sql()}, {Q.rb_median_sql()} mm "
    f"WHERE position = 'RB' AND apy_cap_pct IS NOT NULL AND NOT isnan(apy_cap_pct) AND apy_cap_pct > mm.m"
)


def contract_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All contracts of players with panel history and an above-median running-back contract."""
    return Inputs(spark, tables_dir).cohort.select(*C.COHORT_COLUMNS)


CONTRACT_COHORT_SQL = f"SELECT {', '.join(C.COHORT_COLUMNS)} FROM {_COHORT}"


def rated_player_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract rows (repeats kept) whose player is both a panel player and a top running back."""
    inputs = Inputs(spark, tables_dir)
    kept = C.select_cohort(inputs.contracts, C.top_names(inputs.contracts), C.panel_names(inputs.panel))
    return kept.select("otc_id", "player", "position", "year_signed", "apy_cap_pct")


RATED_PLAYER_CONTRACTS_SQL = (
    f"SELECT otc_id, player, position, year_signed, apy_cap_pct FROM player_contracts "
    f"WHERE player IN {Q.top_names_sql()} AND player IN (SELECT player FROM {_PANEL})"
)


def contract_prior_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cohort contract with every panel season of its player before the signing year."""
    inputs = Inputs(spark, tables_dir)
    joined = H.prior_seasons(
        inputs.cohort.select("otc_id", "player", "year_signed", "position"),
        inputs.panel,
        ["player", "player_id", "season", "attempts", "pass_grade"],
    )
    return joined.select("otc_id", "player", "year_signed", "position", "player_id", "season", "offset", "attempts", "pass_grade")


CONTRACT_PRIOR_SEASONS_SQL = (
    f"SELECT c.otc_id, c.player, c.year_signed, c.position, p.player_id, p.season, "
    f"CAST(p.season - c.year_signed AS INTEGER) AS \"offset\", p.attempts, p.pass_grade "
    f"FROM {_COHORT} c JOIN {_PANEL} p ON p.player = c.player AND p.season < c.year_signed"
)


def player_key_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract site's player keys beside the statistics vendor's, linked by exact name.

    A name that several keys of either side carry is ``ambiguous``: history joined by it mixes players.
    """
    inputs = Inputs(spark, tables_dir)
    families = [inputs.raw(name).select("player", "player_id") for name in STAT_FAMILIES]
    known = reduce(DataFrame.union, families).groupBy("player").agg(F.count_distinct("player_id").alias("player_ids"), F.min("player_id").alias("only_id"))
    signed = inputs.contracts.select("otc_id", "player").distinct()
    keys = signed.groupBy(F.col("player").alias("_name")).agg(F.count_distinct("otc_id").alias("otc_ids"))
    rows = signed.join(keys, F.col("player").eqNullSafe(F.col("_name"))).join(known, "player", "left")
    ids = F.coalesce("player_ids", F.lit(0)).cast("long")
    status = F.when(ids == 0, "missing").when((ids == 1) & (F.col("otc_ids") == 1), "linked").otherwise("ambiguous")
    return rows.select("otc_id", "player", F.when(status == "linked", F.col("only_id")).alias("player_id"), ids.alias("player_ids"), "otc_ids", status.alias("status"))


PLAYER_KEY_CROSSWALK_SQL = """
WITH stats AS (
    SELECT player, player_id FROM rushing_summary UNION ALL SELECT player, player_id FROM passing_summary
    UNION ALL SELECT player, player_id FROM run_blocking UNION ALL SELECT player, player_id FROM run_defense_summary),
pairs AS (SELECT DISTINCT otc_id, player FROM player_contracts),
counted AS (
    SELECT otc_id, player, (SELECT count(DISTINCT s.player_id) FROM stats s WHERE s.player = p.player) AS player_ids,
           (SELECT count(DISTINCT q.otc_id) FROM pairs q WHERE q.player IS NOT DISTINCT FROM p.player) AS otc_ids,
           (SELECT min(s.player_id) FROM stats s WHERE s.player = p.player) AS one
    FROM pairs p)
SELECT otc_id, player, CASE WHEN player_ids = 1 AND otc_ids = 1 THEN one END AS player_id, player_ids, otc_ids,
       CASE WHEN player_ids = 0 THEN 'missing' WHEN player_ids = 1 AND otc_ids = 1 THEN 'linked' ELSE 'ambiguous' END AS status
FROM counted
"""


def features_known_at_signing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cohort contract with its player's earlier seasons as they stood in the signing year.

    Grades restated by later exports, and team ratings that follow from them, stay out.
    """
    inputs = Inputs(spark, tables_dir)
    families = [E.taken(inputs.raw(name), STEMS[name]) for name in ("rushing_summary", "passing_summary", "run_blocking", "run_defense_summary")]
    rows = E.known_seasons(inputs.cohort.select("otc_id", "player", "year_signed", "position"), E.panel_by_edition(*families, inputs.schedules))
    return rows.select(
        "otc_id", "player", "year_signed", "position", "player_id", "season", "attempts", "grades_offense", "grades_run",
        "pass_grade", "run_block_grade", "run_def_score")


def contracts_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort contracts with at least one earlier panel season, with count and span."""
    inputs = Inputs(spark, tables_dir)
    counted = H.history_counts(inputs.cohort, inputs.panel)
    return counted.select(
        "otc_id", "player", "position", "year_signed", "apy_cap_pct", "prior_seasons", "first_season", "last_season"
    )


CONTRACTS_WITH_HISTORY_SQL = (
    f"SELECT c.otc_id, c.player, c.position, c.year_signed, c.apy_cap_pct, count(*) AS prior_seasons, "
    f"min(p.season) AS first_season, max(p.season) AS last_season "
    f"FROM (SELECT *, row_number() OVER () AS _cid FROM {_COHORT}) c "
    f"JOIN {_PANEL} p ON p.player = c.player AND p.season < c.year_signed "
    f"GROUP BY c._cid, c.otc_id, c.player, c.position, c.year_signed, c.apy_cap_pct"
)


def contract_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One contract per (player, year_signed): the highest cap share, with a fixed tie-break."""
    contracts = C.distinct_contracts(Inputs(spark, tables_dir).contracts)
    return C.dedup_per_year(contracts).select(
        "player", "year_signed", "otc_id", "position", "team", "years", "apy", "apy_cap_pct"
    )


CONTRACT_DEDUP_SQL = (
    f"SELECT player, year_signed, otc_id, position, team, years, apy, apy_cap_pct FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY player, year_signed ORDER BY "
    f"(CASE WHEN apy_cap_pct IS NULL OR isnan(apy_cap_pct) THEN 1 ELSE 0 END), apy_cap_pct DESC, "
    f"otc_id ASC NULLS LAST, position ASC NULLS LAST, team ASC NULLS LAST, years ASC NULLS LAST, apy ASC NULLS LAST) AS rn "
    f"FROM {Q.distinct_contracts_sql()} WHERE player IS NOT NULL) WHERE rn = 1"
)


def history_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct seasons found in any cohort contract's pre-signing history."""
    inputs = Inputs(spark, tables_dir)
    return H.history_seasons(inputs.cohort, inputs.panel).orderBy("season")


HISTORY_SEASONS_SQL = (
    f"SELECT DISTINCT p.season FROM {_COHORT} c JOIN {_PANEL} p ON p.player = c.player AND p.season < c.year_signed"
)


def player_history_nest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's panel seasons packed into one season-ordered history array."""
    return H.nest_history(Inputs(spark, tables_dir).panel)


def contract_history_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cohort contract with its player's whole nested panel history (null when none)."""
    inputs = Inputs(spark, tables_dir)
    nested = H.nest_history(inputs.panel).select("player", "history")
    return inputs.cohort.join(nested, "player", "left").select(
        "player", "otc_id", "year_signed", "position", "apy_cap_pct", "history"
    )


def history_long_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pre-signing season's 45 measures as (player, year_signed, offset, measure, value) rows."""
    inputs = Inputs(spark, tables_dir)
    return long_history(inputs.cohort, inputs.panel, LAG_MEASURES)


def _long_sql() -> str:
    dedup = (
        f"(SELECT player, year_signed FROM (SELECT *, row_number() OVER (PARTITION BY player, year_signed ORDER BY "
        f"(CASE WHEN apy_cap_pct IS NULL OR isnan(apy_cap_pct) THEN 1 ELSE 0 END), apy_cap_pct DESC, otc_id ASC NULLS LAST, "
        f"position ASC NULLS LAST, team ASC NULLS LAST, years ASC NULLS LAST, apy ASC NULLS LAST) AS rn FROM {_COHORT} "
        f"WHERE player IS NOT NULL) WHERE rn = 1)"
    )
    one = (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player, season ORDER BY attempts DESC NULLS LAST, "
        f"player_id ASC NULLS LAST) AS rn FROM {_PANEL}) WHERE rn = 1)"
    )
    casts = ", ".join(f"CAST(p.{m} AS DOUBLE) AS {m}" for m in LAG_MEASURES)
    hist = (
        f"(SELECT c.player, c.year_signed, CAST(p.season - c.year_signed AS INTEGER) AS \"offset\", {casts} "
        f"FROM {dedup} c JOIN {one} p ON p.player = c.player AND p.season < c.year_signed)"
    )
    return (
        f"SELECT player, year_signed, \"offset\", measure, value FROM {hist} AS h UNPIVOT INCLUDE NULLS "
        f"(value FOR measure IN ({', '.join(LAG_MEASURES)}))"
    )


HISTORY_LONG_MEASURES_SQL = _long_sql()


def history_summary_per_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort contract: earlier panel rows and seasons, span, mean attempts and pass grade."""
    inputs = Inputs(spark, tables_dir)
    summary = H.history_summary(inputs.cohort, inputs.panel)
    return summary.select(
        "player", "otc_id", "year_signed", "position", "history_rows", "history_seasons",
        "first_season", "last_season", "mean_attempts", "mean_pass_grade",
    )


HISTORY_SUMMARY_PER_CONTRACT_SQL = (
    f"SELECT c.player, c.otc_id, c.year_signed, c.position, count(p.player) AS history_rows, "
    f"count(DISTINCT p.season) AS history_seasons, min(p.season) AS first_season, max(p.season) AS last_season, "
    f"avg(p.attempts) AS mean_attempts, avg(CASE WHEN isnan(p.pass_grade) THEN NULL ELSE p.pass_grade END) AS mean_pass_grade "
    f"FROM (SELECT *, row_number() OVER () AS _cid FROM {_COHORT}) c "
    f"LEFT JOIN {_PANEL} p ON p.player = c.player AND p.season < c.year_signed "
    f"GROUP BY c._cid, c.player, c.otc_id, c.year_signed, c.position"
)


def contract_panel_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signing year: running-back contracts with panel data, earlier history and cohort membership."""
    inputs = Inputs(spark, tables_dir)
    rb = C.distinct_contracts(inputs.contracts).where(F.col("position") == C.COHORT_POSITION)
    first = inputs.panel.groupBy("player").agg(F.min("season").alias("_first"))
    top = C.top_names(inputs.contracts).withColumn("_top", F.lit(True))
    tagged = rb.join(first, "player", "left").join(top, "player", "left")
    has_name = F.col("_first").isNotNull()
    return tagged.groupBy("year_signed").agg(
        F.count("*").alias("rb_contracts"),
        F.count_if(has_name).alias("with_panel_name"),
        F.count_if(has_name & (F.col("_first") < F.col("year_signed"))).alias("with_history"),
        F.count_if(has_name & F.col("_top").isNotNull()).alias("in_cohort"),
    )


CONTRACT_PANEL_COVERAGE_SQL = (
    f"SELECT year_signed, count(*) AS rb_contracts, "
    f"count(*) FILTER (WHERE player IN (SELECT player FROM {_PANEL})) AS with_panel_name, "
    f"count(*) FILTER (WHERE EXISTS (SELECT 1 FROM {_PANEL} p WHERE p.player = c.player AND p.season < c.year_signed)) AS with_history, "
    f"count(*) FILTER (WHERE player IN (SELECT player FROM {_PANEL}) AND player IN {Q.top_names_sql()}) AS in_cohort "
    f"FROM {Q.distinct_contracts_sql()} c WHERE position = 'RB' GROUP BY year_signed"
)


def contract_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name's distinct contracts numbered 0.. in signing order."""
    contracts = C.distinct_contracts(Inputs(spark, tables_dir).contracts)
    return C.sequence(contracts).select("player", "year_signed", "otc_id", "position", "seq")


def contract_apy_millions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct contract's cap share as yearly money in millions."""
    contracts = C.distinct_contracts(Inputs(spark, tables_dir).contracts)
    return C.with_apy_millions(contracts).select("player", "otc_id", "year_signed", "apy_cap_pct", "apy_millions")


CONTRACT_APY_MILLIONS_SQL = (
    f"SELECT player, otc_id, year_signed, apy_cap_pct, CASE WHEN apy_cap_pct IS NULL OR isnan(apy_cap_pct) THEN NULL "
    f"WHEN year_signed = 2023 THEN apy_cap_pct * 208.2 ELSE apy_cap_pct * 255.4 END AS apy_millions "
    f"FROM {Q.distinct_contracts_sql()}"
)


LEAKING_COLUMNS = [
    "player", "position", "team", "is_active", "player_page", "years", "value", "apy", "guaranteed",
    "inflated_value", "inflated_apy", "inflated_guaranteed", "otc_id", "college", "draft_round", "draft_team",
    "cols", "date_of_birth", "height", "weight",
]


def contract_leakage_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract rows reduced to signing year, label and draft position."""
    from panelspark.operators.panel import drop_columns

    return drop_columns(Inputs(spark, tables_dir).contracts, LEAKING_COLUMNS)


CONTRACT_LEAKAGE_DROP_SQL = "SELECT year_signed, apy_cap_pct, draft_year, draft_overall FROM player_contracts"


def numeric_feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer and floating columns of the contracts table, in table order."""
    contracts = Inputs(spark, tables_dir).contracts
    return contracts.select(*C.numeric_columns(contracts))


NUMERIC_FEATURE_COLUMNS_SQL = (
    "SELECT year_signed, years, value, apy, guaranteed, apy_cap_pct, inflated_value, inflated_apy, "
    "inflated_guaranteed, otc_id, weight, draft_year, draft_round, draft_overall FROM player_contracts"
)


def label_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per position: contracts and the counts of each kind of unusable label."""
    return C.label_counts(Inputs(spark, tables_dir).contracts)


LABEL_QUALITY_REPORT_SQL = (
    "SELECT position, count(*) AS contracts, "
    "count(*) FILTER (WHERE apy_cap_pct IS NULL) AS null_label, "
    "count(*) FILTER (WHERE isnan(apy_cap_pct)) AS nan_label, "
    "count(*) FILTER (WHERE isinf(apy_cap_pct)) AS infinite_label, "
    "count(*) FILTER (WHERE NOT isinf(apy_cap_pct) AND NOT isnan(apy_cap_pct) AND abs(apy_cap_pct) >= 3.4028234663852886e38) AS too_large, "
    f"count(*) FILTER (WHERE {_LABEL_OK}) AS valid, "
    "count(*) - count(DISTINCT player_contracts) AS exact_repeats "
    "FROM player_contracts GROUP BY position"
)


def contract_load_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load contracts checking the required columns, and count rows by label status."""
    inputs = Inputs(spark, tables_dir)
    required = ["player", "position", "year_signed", "apy_cap_pct", "draft_year", "draft_overall"]
    contracts = inputs.raw("player_contracts", required=required)
    return C.status_counts(contracts)


CONTRACT_LOAD_CHECK_SQL = (
    "SELECT position, CASE WHEN apy_cap_pct IS NULL THEN 'missing' WHEN isnan(apy_cap_pct) THEN 'nan' "
    "WHEN isinf(apy_cap_pct) THEN 'infinite' WHEN abs(apy_cap_pct) >= 3.4028234663852886e38 THEN 'too_large' "
    "ELSE 'valid' END AS status, count(*) AS contracts FROM player_contracts GROUP BY 1, 2"
)


def valid_label_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract rows whose label is usable for training."""
    contracts = Inputs(spark, tables_dir).contracts
    return contracts.where(is_valid_label("apy_cap_pct")).select("otc_id", "year_signed", "position", "apy_cap_pct")


VALID_LABEL_FILTER_SQL = f"SELECT otc_id, year_signed, position, apy_cap_pct FROM player_contracts WHERE {_LABEL_OK}"


def holdout_split(spark: SparkSession, tables_dir: str, holdout_players: list[str] | None = None) -> DataFrame:
    """Distinct contracts tagged 'holdout' (listed players) or 'train' (other named players).

    Without a list, the player with the most contracts is held out, the first by name among equals.
    """
    contracts = C.distinct_contracts(Inputs(spark, tables_dir).contracts)
    names = holdout_players
    if names is None:
        most = contracts.where("player is not null").groupBy("player").count().orderBy(F.desc("count"), "player").first()
        names = [most["player"]] if most else []
    return C.holdout_parts(contracts, names).select("otc_id", "player", "year_signed", "apy_cap_pct", "part")


def label_median_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and median of cap share per position over distinct contracts."""
    q = C.position_quantiles(Inputs(spark, tables_dir).contracts, [0.25, 0.5, 0.75])
    return q.select(
        "position", F.col("n").alias("contracts"), F.col("q_0").alias("q25"), F.col("q_1").alias("median"),
        F.col("q_2").alias("q75"),
    )


LABEL_MEDIAN_BY_POSITION_SQL = (
    f"SELECT position, count(apy_cap_pct) AS contracts, quantile_cont(apy_cap_pct, 0.25) AS q25, "
    f"quantile_cont(apy_cap_pct, 0.5) AS median, quantile_cont(apy_cap_pct, 0.75) AS q75 "
    f"FROM {Q.distinct_contracts_sql()} WHERE apy_cap_pct IS NOT NULL AND NOT isnan(apy_cap_pct) GROUP BY position"
)


def label_encode(spark: SparkSession, tables_dir: str, column: str = "position") -> DataFrame:
    """Distinct contracts with a text column coded 0..k-1 in sorted order."""
    from panelspark.ml.prepare import LabelCodes

    contracts = C.distinct_contracts(Inputs(spark, tables_dir).contracts)
    codes = LabelCodes.fit(contracts, column)
    return codes.transform(contracts, "code").select("otc_id", "year_signed", F.col(column).alias("value"), "code")


LABEL_ENCODE_SQL = (
    f"SELECT otc_id, year_signed, position AS value, CAST(d.code AS INTEGER) AS code FROM {Q.distinct_contracts_sql()} c "
    f"LEFT JOIN (SELECT position AS v, dense_rank() OVER (ORDER BY position) - 1 AS code FROM "
    f"(SELECT DISTINCT position FROM player_contracts WHERE position IS NOT NULL)) d ON d.v = c.position"
)


def approx_label_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quantiles of cap share per position, with the exact label count."""
    contracts = C.distinct_contracts(Inputs(spark, tables_dir).contracts)
    return A.approx_quantiles_long(contracts, "apy_cap_pct", "position").select("position", "p", "contracts", "value")


def history_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort (player, year_signed) with earlier panel seasons: how many seasons, the nearest
    and oldest lag they reach, how many lags inside that span are empty (a skipped or low-volume
    season leaves its lag features null), and which.

    One equi-join with the residual ``season < year_signed`` and one group-by per contract; a
    contract's lag set holds at most one entry per season.
    """
    inputs = Inputs(spark, tables_dir)
    keys = inputs.cohort.select("player", "year_signed").distinct()
    joined = H.prior_seasons(keys, inputs.panel, ["player", "season"])
    lag = (-F.col("offset")).cast("int")
    per = joined.groupBy("player", "year_signed").agg(
        F.count_distinct("season").alias("history_seasons"),
        F.min(lag).alias("nearest_lag"),
        F.max(lag).alias("oldest_lag"),
        F.collect_set(lag).alias("_lags"),
    )
    return per.select(
        "player", "year_signed", "history_seasons", "nearest_lag", "oldest_lag",
        (F.col("oldest_lag") - F.col("nearest_lag") + 1 - F.col("history_seasons")).alias("inner_gaps"),
        F.array_sort(F.array_except(F.sequence("nearest_lag", "oldest_lag"), F.col("_lags"))).alias("empty_lags"),
    )


HISTORY_GAP_REPORT_SQL = (
    f"SELECT c.player, c.year_signed, count(DISTINCT p.season) AS history_seasons, "
    f"CAST(min(c.year_signed - p.season) AS INTEGER) AS nearest_lag, "
    f"CAST(max(c.year_signed - p.season) AS INTEGER) AS oldest_lag, "
    f"max(c.year_signed - p.season) - min(c.year_signed - p.season) + 1 - count(DISTINCT p.season) AS inner_gaps, "
    f"list_sort(list_filter(CAST(range(min(c.year_signed - p.season), max(c.year_signed - p.season) + 1) AS INTEGER[]), "
    f"lambda x: NOT list_contains(list(DISTINCT CAST(c.year_signed - p.season AS INTEGER)), x))) AS empty_lags "
    f"FROM (SELECT DISTINCT player, year_signed FROM {_COHORT}) c "
    f"JOIN {_PANEL} p ON p.player = c.player AND p.season < c.year_signed GROUP BY 1, 2"
)
