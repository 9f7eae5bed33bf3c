"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of input
tables. All but the last return documents with the same columns. ``run`` writes every stage's result
to the shared folder before the next one starts, so a lost executor costs no earlier stage.

Every row is judged by its own text, also if its doc_id is null or stands on several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import leaks, near_copies, packing, personal_data, toxicity
from panelspark.llm.documents import row_key, stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled ones, does not take for toxic."""
    model = toxicity.learn(docs, table(spark, tables_dir, "labels").select("doc_id", "toxic"))
    return toxicity.clean(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near copies; repeated rows count once."""
    return near_copies.one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    found = leaks.leaks(docs.select(row_key().alias("doc_id"), "text"), table(spark, tables_dir, "benchmark"))
    return docs.join(found.select(F.col("doc_id").alias("leak")).distinct(), row_key() == F.col("leak"), "left_anti")


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind."""
    clean = personal_data.redacted(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Which part of which document stands where in which training sequence."""
    return packing.packed(docs, packing.word_count(), F.xxhash64(F.lower("text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed sequences."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
