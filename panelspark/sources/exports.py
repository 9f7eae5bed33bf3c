"""Yearly CSV exports as they are downloaded: ``<stem>.csv`` and ``<stem> (k).csv`` in one folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators.snapshots import LATEST_SEASON, season_col

# Quotes inside quotes are doubled, and a quoted cell may hold line breaks.
OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "emptyValue": ""}
MISSING = ("", "NA")


def read_exports(spark: SparkSession, folder: str, stem: str, schema: T.StructType, latest: int = LATEST_SEASON) -> DataFrame:
    """All rows of a family's exports with the columns of ``schema``, as the cleaning steps take them.

    Columns are matched by header name, whatever their order in a file; one that a file lacks is null, and so
    is a cell that is empty, NA (quoted or not) or unreadable as its column's type. ``source_file`` is the
    file's name, and ``pulled_at`` the time it was last written unless the file has such a column. Files with
    other names are left alone.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    files = files.select("path", F.element_at(F.split("path", "/"), -1).alias("source_file"), "modificationTime")
    # File names allow for one export of each season, so this is a short list.
    found = files.where(season_col("source_file", stem, latest).isNotNull()).orderBy("source_file").collect()
    if not found:
        raise FileNotFoundError(f"no export of {stem!r} in {folder}")

    def one(path: str, name: str, written: object) -> DataFrame:
        rows = spark.read.options(**OPTIONS).csv(path)
        cells = {c: F.when(~F.col(f"`{c}`").isin(*MISSING), F.col(f"`{c}`")) for c in rows.columns}
        known = {"pulled_at": F.lit(written)} | cells | {"source_file": F.lit(name)}
        return rows.select(*(known.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name) for f in schema.fields))

    return reduce(DataFrame.unionByName, [one(f["path"], f["source_file"], f["modificationTime"]) for f in found])
