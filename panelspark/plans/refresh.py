"""Upkeep of the written lag feature table: only rows whose inputs changed are computed and written again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import contracts as C
from panelspark.operators.lags import KEY_COLUMNS, lag_feature_table, lag_inputs
from panelspark.plans.common import Inputs, default_holdout, stored
from panelspark.session import run_id
from panelspark.sources.changes import read_rows, write_changes
from panelspark.sources.publish import publish

INPUTS = "inputs"


def refresh_lag_features(spark: SparkSession, table_dir: str, inputs: Inputs, holdout_players: list[str] | None = None) -> DataFrame:
    """Bring the lag table at ``table_dir`` up to the tables of ``inputs``, and return it; the first call writes it whole.

    A new export can change a season, a team's rating, the seasons of that team's opponents, and so contracts of
    players whom the export does not name. Every row therefore keeps a number made from all that it was built from.
    The numbers are compared with those of the tables as they are now, and only rows with another number, new rows
    and lost ones are touched. Running it again changes nothing.
    """
    work = f"{table_dir.rstrip('/')}/work-{run_id()}"
    panel = stored(inputs.panel, f"{work}/panel")
    cohort = C.cohort(inputs.contracts, panel)
    names = default_holdout(inputs) if holdout_players is None else holdout_players
    now = lag_inputs(cohort, panel, names).withColumnRenamed(INPUTS, "_now")
    written = read_rows(spark, table_dir, KEY_COLUMNS)
    if written is None:
        publish(lag_feature_table(cohort, panel, names).join(now.withColumnRenamed("_now", INPUTS), KEY_COLUMNS), table_dir)
    else:
        both = now.join(written.select(*KEY_COLUMNS, INPUTS), KEY_COLUMNS, "full_outer")
        changed = stored(both.where(~F.col("_now").eqNullSafe(F.col(INPUTS))).select(*KEY_COLUMNS, F.col("_now").alias(INPUTS)), f"{work}/changed")
        if not changed.isEmpty():
            there = changed.where(F.col(INPUTS).isNotNull())
            rows = lag_feature_table(cohort.join(there, KEY_COLUMNS, "left_semi"), panel, names).join(there, KEY_COLUMNS)
            write_changes(spark, table_dir, rows, changed.where(F.col(INPUTS).isNull()), KEY_COLUMNS)
    return read_rows(spark, table_dir, KEY_COLUMNS).drop(INPUTS)
