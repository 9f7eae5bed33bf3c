"""Team-code recoding.

Schedules use the league's team codes and the statistics use the vendor's; teams also relocated.
Each source has its own alias map so both conventions can be expressed. No target code is also a
source code in any map, so one lookup equals applying the replacements in sequence, and recoding
is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# League schedule codes -> statistics vendor codes (relocations and spelling differences).
SCHEDULE_CODES = {
    "ARI": "ARZ", "BAL": "BLT", "CLE": "CLV", "HOU": "HST", "STL": "LA", "SD": "LAC", "OAK": "LV",
}
# Run-defence exports: relocations only; the vendor's 'SL' is left as it is.
DEFENSE_CODES = {"SD": "LAC", "STL": "LA", "OAK": "LV"}
# Blocking, passing and rushing exports: relocations in the vendor's spelling.
OFFENSE_CODES = {"SD": "LAC", "SL": "LA", "OAK": "LV"}

# Which map each statistics family's ratings use.
FAMILY_CODES = {
    "run_defense_summary": DEFENSE_CODES,
    "run_blocking": OFFENSE_CODES,
    "passing_summary": OFFENSE_CODES,
    "rushing_summary": OFFENSE_CODES,
}


def recode_col(col: Column | str, mapping: dict[str, str]) -> Column:
    """Exact, case-sensitive lookup; other values and nulls pass through unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for old, new in mapping.items():
        expr = F.when(c == F.lit(old), F.lit(new)) if expr is None else expr.when(c == F.lit(old), F.lit(new))
    return c if expr is None else expr.otherwise(c)


def recode(df: DataFrame, mapping: dict[str, str], cols: list[str]) -> DataFrame:
    """Recode ``cols`` of ``df`` in one projection."""
    return df.withColumns({c: recode_col(c, mapping) for c in cols})


def sql_recode(col: str, mapping: dict[str, str]) -> str:
    """The same lookup as a SQL CASE expression (used by the SQL statements of the jobs)."""
    whens = " ".join(f"WHEN {col} = '{old}' THEN '{new}'" for old, new in mapping.items())
    return f"(CASE {whens} ELSE {col} END)"
