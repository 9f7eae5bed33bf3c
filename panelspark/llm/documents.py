"""What the corpus operators share: reading tables, row keys, and cutting lineage in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import shared_dir

#: Words are runs of characters other than space and \t to \r.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def row_key() -> Column:
    """(doc_id, hash of the text): tells apart rows that share a doc_id; a null doc_id equals itself.

    Rows that repeat both doc_id and text have one key, so they count as one document.
    """
    return F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("digest"))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once under the shared folder and read it back, which cuts its lineage.

    The copy outlives a lost executor, unlike cached blocks.
    """
    path = f"{shared_dir(frame.sparkSession)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """How many shuffle partitions the session asks for; packed exchanges size their buckets by it."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
