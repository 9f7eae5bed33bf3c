"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (rather than trusting whatever a file holds) makes a missing or
retyped column fail the job at the start, not produce silently wrong ratings later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column types by table, in table order. Short names map onto Spark types below.
_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}

RUSHING_MEASURES = [
    "attempts", "avoided_tackles", "breakaway_attempts", "breakaway_percent", "breakaway_yards",
    "declined_penalties", "designed_yards", "drops", "elu_recv_mtf", "elu_rush_mtf", "elu_yco",
    "elusive_rating", "explosive", "first_downs", "fumbles", "gap_attempts", "grades_hands_fumble",
    "grades_offense", "grades_offense_penalty", "grades_pass", "grades_pass_block",
    "grades_pass_route", "grades_run", "grades_run_block", "longest", "penalties", "rec_yards",
    "receptions", "routes", "run_plays", "scramble_yards", "scrambles", "targets", "total_touches",
    "touchdowns", "yards", "yards_after_contact", "yco_attempt", "ypa", "yprr", "zone_attempts",
]
_RUSHING_DOUBLES = {
    "breakaway_percent", "elusive_rating", "grades_hands_fumble", "grades_offense",
    "grades_offense_penalty", "grades_pass", "grades_pass_block", "grades_pass_route", "grades_run",
    "grades_run_block", "yco_attempt", "ypa", "yprr",
}

_EXPORT_TAIL = [("source_file", "string"), ("pulled_at", "timestamp")]

_SPECS: dict[str, list[tuple[str, str]]] = {
    "rushing_summary": [
        ("player", "string"), ("player_id", "bigint"), ("position", "string"),
        ("team_name", "string"), ("franchise_id", "int"), ("player_game_count", "int"),
    ]
    + [(m, "double" if m in _RUSHING_DOUBLES else "int") for m in RUSHING_MEASURES]
    + _EXPORT_TAIL,
    "passing_summary": [
        ("player", "string"), ("player_id", "bigint"), ("position", "string"),
        ("team_name", "string"), ("player_game_count", "int"), ("accuracy_percent", "double"),
        ("aimed_passes", "int"), ("attempts", "int"), ("avg_depth_of_target", "double"),
        ("avg_time_to_throw", "double"), ("bats", "int"), ("big_time_throws", "int"),
        ("btt_rate", "double"), ("completion_percent", "double"), ("completions", "int"),
        ("declined_penalties", "int"), ("def_gen_pressures", "int"), ("drop_rate", "double"),
        ("dropbacks", "int"), ("drops", "int"), ("first_downs", "int"), ("franchise_id", "int"),
        ("grades_hands_fumble", "double"), ("grades_offense", "double"),
        ("grades_pass", "double"), ("grades_run", "double"), ("hit_as_threw", "int"),
        ("interceptions", "int"), ("passing_snaps", "int"), ("penalties", "int"),
        ("pressure_to_sack_rate", "double"), ("qb_rating", "double"), ("sack_percent", "double"),
        ("sacks", "int"), ("scrambles", "int"), ("spikes", "int"), ("thrown_aways", "int"),
        ("touchdowns", "int"), ("turnover_worthy_plays", "int"), ("twp_rate", "double"),
        ("yards", "int"), ("ypa", "double"),
    ]
    + _EXPORT_TAIL,
    "run_blocking": [
        ("player", "string"), ("player_id", "bigint"), ("position", "string"),
        ("team_name", "string"), ("franchise_id", "int"), ("player_game_count", "int"),
        ("block_percent", "double"), ("declined_penalties", "int"),
        ("gap_grades_run_block", "double"), ("grades_offense", "double"),
        ("grades_pass_block", "double"), ("grades_run_block", "double"),
        ("non_spike_pass_block", "int"), ("penalties", "int"), ("pressures_allowed", "int"),
        ("sacks_allowed", "int"), ("snap_counts_run_block", "int"),
        ("zone_grades_run_block", "double"),
    ]
    + _EXPORT_TAIL,
    "run_defense_summary": [
        ("player", "string"), ("player_id", "bigint"), ("position", "string"),
        ("team_name", "string"), ("franchise_id", "int"), ("player_game_count", "int"),
        ("avg_depth_of_tackle", "double"), ("declined_penalties", "int"),
        ("forced_fumbles", "int"), ("grades_defense", "double"),
        ("grades_run_defense", "double"), ("grades_tackle", "double"),
        ("missed_tackle_rate", "double"), ("missed_tackles", "int"), ("penalties", "int"),
        ("snap_counts_run", "int"), ("stops", "int"), ("tackles", "int"),
    ]
    + _EXPORT_TAIL,
    "schedules": [
        ("game_id", "string"), ("season", "int"), ("game_type", "string"), ("week", "int"),
        ("gameday", "string"), ("home_team", "string"), ("away_team", "string"),
        ("home_score", "int"), ("away_score", "int"), ("location", "string"),
    ],
    "player_contracts": [
        ("player", "string"), ("position", "string"), ("team", "string"),
        ("is_active", "boolean"), ("year_signed", "int"), ("years", "int"), ("value", "double"),
        ("apy", "double"), ("guaranteed", "double"), ("apy_cap_pct", "double"),
        ("inflated_value", "double"), ("inflated_apy", "double"),
        ("inflated_guaranteed", "double"), ("player_page", "string"), ("otc_id", "bigint"),
        ("date_of_birth", "string"), ("height", "string"), ("weight", "int"),
        ("college", "string"), ("draft_year", "int"), ("draft_round", "int"),
        ("draft_overall", "int"), ("draft_team", "string"),
    ],
}

_CONTRACT_COLS = T.ArrayType(
    T.StructType(
        [
            T.StructField("year", T.IntegerType()),
            T.StructField("cap_number", T.DoubleType()),
            T.StructField("cash_paid", T.DoubleType()),
        ]
    )
)

# File-name stem of each statistics family's yearly exports (the blocking stem is spelled as the
# vendor's files are).
STEMS = {
    "rushing_summary": "rushing_summary",
    "passing_summary": "passing_summary",
    "run_blocking": "offense_run_blockng",
    "run_defense_summary": "run_defense_summary",
}

STAT_FAMILIES = list(STEMS)


def schema_of(name: str) -> T.StructType:
    """The declared schema of input table ``name``."""
    fields = [T.StructField(c, _TYPES[t], True) for c, t in _SPECS[name]]
    if name == "player_contracts":
        fields.append(T.StructField("cols", _CONTRACT_COLS, True))
    return T.StructType(fields)


class SchemaMismatch(ValueError):
    """Raised when a stored table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, expected: T.StructType, required: list[str] | None = None) -> None:
    """Fail when ``required`` columns (default: all declared ones) are missing or retyped."""
    have = {f.name: f.dataType for f in df.schema.fields}
    wanted = required if required is not None else [f.name for f in expected.fields]
    types = {f.name: f.dataType for f in expected.fields}
    missing = [c for c in wanted if c not in have]
    retyped = [c for c in wanted if c in have and c in types and have[c] != types[c]]
    if missing or retyped:
        raise SchemaMismatch(
            f"missing columns: {missing}; retyped columns: "
            + ", ".join(f"{c} ({have[c].simpleString()} != {types[c].simpleString()})" for c in retyped)
        )


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, required: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, checked against its declared schema.

    The check runs on the file footer only; the returned DataFrame selects the declared columns in
    declared order, so Catalyst prunes whatever a query does not use.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    expected = schema_of(name)
    check_schema(df, expected, required)
    names = [f.name for f in expected.fields if f.name in df.columns]
    return df.select(*names)
