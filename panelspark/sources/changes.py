"""Tables of keyed rows that are kept current by writing changed rows only.

A table is one complete version (``sources.publish``) and, beside it, the changes made since, one part for each
refresh (``sources.parts``). A reader takes the newest row of every key; a changed row that is ``gone`` hides its
key. Each change is committed at once, so a stopped refresh leaves the table as it was. After ``MOST`` changes the
rows as they then stand become a new complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.session import run_id
from panelspark.sources.parts import current_parts, read_parts, write_parts
from panelspark.sources.publish import latest_path, publish

CHANGE = "change"
GONE = "gone"
MOST = 20


def _changes_dir(version: str) -> str:
    return f"{version}-changes"


def read_rows(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame | None:
    """The table's rows as they stand, or None if it was never written. Keys are never null."""
    found = latest_path(spark, table_dir)
    if found is None:
        return None
    whole = spark.read.parquet(found[0])
    changes = read_parts(spark, _changes_dir(found[0]), CHANGE, "string")
    if changes is None:
        return whole
    newest = Window.partitionBy(*keys).orderBy(F.desc(CHANGE))
    last = changes.withColumn("_at", F.row_number().over(newest)).where(f"_at = 1 and not {GONE}")
    return whole.join(changes.select(*keys).distinct(), keys, "left_anti").unionByName(last.select(*whole.columns))


def write_changes(spark: SparkSession, table_dir: str, rows: DataFrame, gone: DataFrame, keys: list[str], most: int = MOST) -> None:
    """Put ``rows`` in the place of the rows with their keys, and take out the keys of ``gone``, in one commit."""
    folder, part = _changes_dir(latest_path(spark, table_dir)[0]), run_id()
    both = rows.withColumn(GONE, F.lit(False)).unionByName(gone.select(*keys, F.lit(True).alias(GONE)), allowMissingColumns=True)
    write_parts(both.withColumn(CHANGE, F.lit(part)), folder, CHANGE, [part])
    if len(current_parts(spark, folder)) >= most:
        publish(read_rows(spark, table_dir, keys), table_dir)
