"""Document fingerprints after I-Match: hashes of rare-enough terms under several random lexicons.

A term enters the lexicon if the share of documents that hold it lies in a band: words of every
document say nothing about one, and words of a single document are often typing errors. The lexicon is
dealt at random into ``SLOTS`` subsets. Each gives one hash: that of all the document's distinct terms in the
subset, sorted. Two documents agree on a slot if they hold the same terms of its subset; their likeness is the
share of such slots among those in which either holds any. An edit changes only the slots of changed terms.

Only DataFrame functions run here: words are exploded and folded back into one row per document
before any shuffle, and the lexicon is broadcast. Its size has a bound that does not grow with the
corpus: at most (mean distinct terms of a document) / ``band[0]`` terms. One shuffle by document serves the
hashes of its slots and the fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.documents import WORD_BREAK, row_key, stored, table

#: Shares of documents between which a term counts.
BAND = (0.001, 0.05)
SLOTS = 128
#: Ranges of doc_id within which documents are put in order; bounds a driver-side list.
RANGES = 200


def terms(text: Column) -> Column:
    """Distinct hashed terms of a text; null and blank texts have the one empty term."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAK))


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """Hashes of the terms (column ``term``) held by a share of documents within ``band``."""
    held = docs.select(F.explode(terms(F.col("text"))).alias("word")).groupBy(F.xxhash64("word").alias("term")).count()
    total = docs.agg(F.count(F.lit(1)).alias("total"))
    share = F.col("count") / F.col("total")
    return held.join(F.broadcast(total)).where(share.between(*band)).select("term")


def fingerprints(texts: DataFrame, lexicon: DataFrame, slots: int = SLOTS, by: list[str] = ["key"]) -> DataFrame:
    """One row for each of the columns ``by``, from those and ``text``: the columns and ``slots``, a sorted array.

    Each entry holds the number of a slot (high 8 bits) and a hash of its terms. A document without any
    lexicon term has the hash of its whole text as its only entry, below 0, so equal texts, empty ones too,
    always have equal fingerprints, and others do not agree by lack of terms. ``slots`` is at most 128.
    """
    split = texts.select(*by, terms(F.col("text")).alias("words"))
    # A step of its own: beside explode, the hash would be computed for every word.
    split = split.select(*by, "words", F.hash(F.sort_array("words")).alias("all"))
    # The null at the end keeps documents without lexicon terms.
    words = split.select(*by, "all", F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("word"))
    hashed = words.select(*by, "all", F.when(F.col("word").isNotNull(), F.xxhash64("word")).alias("term"))
    listed = F.broadcast(lexicon.select("term", F.lit(True).alias("listed")))
    held = hashed.join(listed, "term", "left").where("listed or term is null").withColumn("term", F.when(F.col("term").isNotNull(), F.hash("term")))
    held = held.groupBy(*by).agg(F.min("all").alias("all"), F.collect_set("term").alias("terms"))
    # Rows of a document are together already, so neither of these steps shuffles.
    each = held.select(*by, "all", F.explode_outer("terms").alias("term")).withColumn("slot", F.pmod("term", F.lit(slots)))
    hashes = each.groupBy(*by, "all", "slot").agg(F.hash(F.sort_array(F.collect_list("term"))).alias("hash"))
    whole = F.col("all").bitwiseOR(F.lit(-(1 << 31)))
    entry = F.coalesce(F.shiftleft("slot", 24).bitwiseOR(F.col("hash").bitwiseAND(F.lit(0xFFFFFF))), whole)
    return hashes.groupBy(*by).agg(F.sort_array(F.collect_list(entry)).alias("slots"))


def likeness(left: Column, right: Column) -> Column:
    """Share of slots on which two fingerprints agree among those that either has, 0 to 1."""
    used = [F.transform(side, lambda entry: F.shiftrightunsigned(entry, 24)) for side in (left, right)]
    return F.size(F.array_intersect(left, right)) / F.size(F.array_union(*used))


def as_text(slots: Column) -> Column:
    """A fingerprint as lowercase hex, two digits for the slot and six for the hash of each entry."""
    return F.array_join(F.transform(slots, lambda entry: F.lpad(F.lower(F.hex(entry.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), " ")


def followers(documents: DataFrame, ranges: int = RANGES) -> DataFrame:
    """Columns ``key``, ``n_chars`` and ``next``: the key that follows in ascending order; the first follows the last.

    Keys are put in order within ranges of about equal size, then the ranges' ends are tied
    together, so no task sorts all of them.
    """
    steps = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(documents.agg(F.percentile_approx("key.doc_id", steps, ranges * 20)).first()[0] or []))
    place = F.size(F.filter(F.lit(bounds), lambda b: b <= F.col("key.doc_id"))) if bounds else F.lit(0)
    placed = documents.distinct().withColumn("range", F.when(F.col("key.doc_id").isNull(), -1).otherwise(place))
    order = Window.orderBy("range")
    ends = placed.groupBy("range").agg(F.min("key").alias("first"))
    ends = ends.select("range", F.coalesce(F.lead("first").over(order), F.first("first").over(order.rowsBetween(Window.unboundedPreceding, 0))).alias("beyond"))
    after = F.lead("key").over(Window.partitionBy("range").orderBy("key"))
    return placed.withColumn("after", after).join(F.broadcast(ends), "range").select("key", "n_chars", F.coalesce("after", "beyond").alias("next"))


def with_edits(docs: DataFrame, order: DataFrame) -> DataFrame:
    """Each document's text and, as ``edited``, a copy whose last quarter gives way to the start of the next document.

    ``docs`` has ``key`` and ``text``; ``order`` is what ``followers`` returns.
    """
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    starts = docs.withColumnRenamed("key", "next").join(order, "next").select("key", F.expr("substring(text, 1, cast(floor(n_chars / 4) as int))").alias("start"), quarter.alias("quarter"))
    return docs.join(starts, "key").select("key", "text", F.concat(F.expr("substring(text, 1, length(text) - quarter)"), "start").alias("edited"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and how alike they are.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited (likeness
    to the edited text) and near_next (likeness to the next document). Null texts count as empty.
    Rows that repeat doc_id and text give one row; a doc_id with several texts gives one row for each.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(row_key().alias("key"), "text")
    order = stored(followers(docs.select("key", F.length("text").cast("long").alias("n_chars"))), "order")
    # Keys of one type, or the join would cast them and lose track of where rows are.
    docs = docs.withColumn("key", F.col("key").cast(order.schema["key"].dataType))
    # Both texts of a document stand on one row, so their fingerprints need no further shuffle.
    own, changed = F.struct(F.lit(None).cast("string").alias("sha256"), "text"), F.struct(F.sha2("edited", 256).alias("sha256"), F.col("edited").alias("text"))
    both = with_edits(docs, order).select("key", F.inline(F.array(own, changed)))
    found = fingerprints(both, lexicon(docs), by=["key", "sha256"])
    first, second = F.when(F.col("sha256").isNull(), F.col("slots")), F.when(F.col("sha256").isNotNull(), F.col("slots"))
    found = stored(found.groupBy("key").agg(F.max("sha256").alias("edited_sha256"), F.max(first).alias("slots"), F.max(second).alias("edited_slots")), "fingerprints")
    following = found.select(F.col("key").alias("next"), F.col("slots").alias("next_slots"))
    return order.join(found, "key").join(following, "next").select(
        "key.doc_id", "n_chars", "edited_sha256",
        as_text(F.col("slots")).alias("fingerprint"), as_text(F.col("edited_slots")).alias("edited_fingerprint"),
        likeness(F.col("slots"), F.col("edited_slots")).alias("near_edited"),
        likeness(F.col("slots"), F.col("next_slots")).alias("near_next"),
    )
