"""Near copies: documents linked by a Jaccard similarity of at least ``SIMILAR`` on five-word shingles.

Jaccard distance is a metric, so documents far apart from a pivot need not meet those close to it. But
nearly all pairs of texts are at distance 1, where no pivot tells them apart. Regions are therefore
formed around shingles, rarest first: texts within the distance limit differ in so few shingles that
they must share one among the first n - ceil(SIMILAR * n) + 1 of each (n: shingles of the text). A
text is replicated into the regions of those shingles only, and one with too few shingles in any
other text enters no region at all. Of regions with the same texts only one is kept.

In each region one text is the pivot. All others are measured against it exactly, and those within the
limit are linked. Regions that still hold several components are joined again around other pivots.
At last, texts of different components are compared in pairs, but only if their distances to the pivot
differ by no more than the limit (triangle inequality) and parity sketches allow the pair. Neither
test can dismiss a link. The links within a component are never written out in pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import textblocks as tb
from panelspark.llm.documents import row_key, stored, table
from panelspark.llm.totals import corpus_totals, grouped, with_answers

SHINGLE = 5
#: Percent of the union that two sets must share.
SIMILAR = 75
#: Further pivots tried in regions that still hold several components before the rest is compared.
TURNS = 2
#: Bits of a set's parity sketch.
SKETCH = 1024


def shingles(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every distinct shingle, by document; a shorter text is one shingle."""
    data = tb.LOWER[block.data]
    starts, ends, doc = tb.words(data, block.offsets)
    word = tb.word_hashes(data, starts, ends)
    hashes = tb.window_hashes(word, SHINGLE)
    within = doc[: len(hashes)] == doc[SHINGLE - 1 :] if len(hashes) else np.zeros(0, bool)
    docs, found = [doc[: len(hashes)][within]], [hashes[within]]
    count = np.bincount(doc, minlength=block.rows.num_rows)
    first = np.cumsum(count) - count
    for length in range(1, SHINGLE):
        short = np.flatnonzero(count == length)
        if len(short):
            docs.append(short)
            found.append(np.array([tb.window_hashes(word[i : i + length], length)[0] for i in first[short]], np.uint64) + np.uint64(length))
    doc, found = np.concatenate(docs), np.concatenate(found)
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])
    return doc[new], found[new]


def shingle_counts(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(shingles(block)[1], return_counts=True)


def described(block: tb.Block, totals: np.ndarray) -> pa.Table:
    """Every document's set size and class (equal sets, equal class); for one of each class that may have links, the set and its regions."""
    doc, found = shingles(block)
    held = totals[np.searchsorted(np.unique(found), found)]
    size = np.bincount(doc, minlength=block.rows.num_rows)
    ends = np.concatenate([[0], np.cumsum(size)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tb.mix(found))])
    same = tb.mix(sums[ends[1:]] - sums[ends[:-1]] + size.astype(np.uint64)).view(np.int64)
    shared = np.bincount(doc, held > 1, block.rows.num_rows)
    first = np.zeros(len(size), bool)
    first[np.unique(same, return_index=True)[1]] = True
    sets, regions, sketches = [None] * len(size), [None] * len(size), [None] * len(size)
    for i in np.flatnonzero(first & (size > 0) & (100 * shared >= SIMILAR * size)).tolist():
        part, often = found[ends[i] : ends[i + 1]], held[ends[i] : ends[i + 1]]
        window = len(part) - -(-SIMILAR * len(part) // 100) + 1
        order = np.lexsort((part, often))[:window]
        sets[i] = np.unique((part >> np.uint64(32)).astype(np.uint32)).tobytes()
        regions[i] = tb.mix(part[order][often[order] > 1]).view(np.int64)
        sketches[i] = np.packbits(np.bincount((part & np.uint64(SKETCH - 1)).astype(np.int64), minlength=SKETCH).astype(np.uint8) & 1).view(np.int64)
    return pa.table({
        "doc_id": tb.ids(block.rows), "size": pa.array(size, pa.int64()), "class": pa.array(same),
        "shingles": pa.array(sets, pa.binary()), "regions": pa.array(regions, pa.list_(pa.int64())), "sketch": pa.array(sketches, pa.list_(pa.int64())),
    })


def measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) of classes with their exact ``distance`` and whether they are ``linked``.

    Sets are compared by 32 bits of each hash, which could tip only pairs within a millionth of the limit.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.array([
                len(np.intersect1d(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), assume_unique=True))
                for x, y in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist())
            ], np.int64)
            union = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy() - both
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(1 - both / union), pa.array(100 * both >= SIMILAR * union)], ["a", "b", "distance", "linked"])

    left = sets.select(F.col("class").alias("a"), F.col("size").alias("size_a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("class").alias("b"), F.col("size").alias("size_b"), F.col("shingles").alias("set_b"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a long, b long, distance double, linked boolean")


def components(links: DataFrame) -> DataFrame:
    """Columns ``class`` and ``component``, the smallest class that links lead to, for all classes with a link.

    Labels spread along links and then jump to the label of their label, so long chains take few steps.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("class")).agg(F.least("class", F.min("b")).alias("component")), "components")
    while True:
        near = both.join(labels.withColumnRenamed("class", "b"), "b").select(F.col("a").alias("class"), "component")
        spread = near.union(labels).groupBy("class").agg(F.min("component").alias("component"))
        further = labels.select(F.col("class").alias("component"), F.col("component").alias("beyond"))
        after = stored(spread.join(further, "component", "left").select("class", F.least("component", "beyond").alias("component")), "components")
        if not after.join(labels, ["class", "component"], "left_anti").take(1):
            return after
        labels = after


def joined_by(links: DataFrame, known: DataFrame) -> DataFrame:
    """``known`` components after further ``links``. Only the links between components are followed, not those within."""
    label = known.withColumnRenamed("component", "label")
    ends = links.join(label.withColumnRenamed("class", "a"), "a", "left").select("b", F.coalesce("label", "a").alias("a"))
    ends = ends.join(label.withColumnRenamed("class", "b"), "b", "left").select("a", F.coalesce("label", "b").alias("b"))
    wider = components(ends.where("a != b"))
    further = wider.select(F.col("class").alias("component"), F.col("component").alias("beyond"))
    renamed = known.join(further, "component", "left").select("class", F.coalesce("beyond", "component").alias("component"))
    return stored(renamed.union(wider).distinct(), "components")


def distinct_regions(regions: DataFrame) -> DataFrame:
    """``region`` and ``pivot``, its smallest class, of one region for every set of two or more classes that share any."""
    members = regions.groupBy("region").agg(F.min("class").alias("pivot"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("class")).alias("members"))
    return members.where("n > 1").groupBy("pivot", "n", "members").agg(F.min("region").alias("region")).select("region", "pivot")


def mixed(regions: DataFrame, components: DataFrame) -> DataFrame:
    """Regions whose texts are of different components, with a column ``component``."""
    members = regions.select("region", "class", "size", "distance").join(components, "class", "left").withColumn("component", F.coalesce("component", "class"))
    several = members.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("region")
    return members.join(several, "region")


def may_link(near: str, far: str, size: str, other: str) -> Column:
    """Whether two sets can still be similar, by their distances to a common pivot and by their sizes."""
    return (F.abs(F.col(near) - F.col(far)) <= 1 - SIMILAR / 100 + 1e-9) & (100 * F.least(size, other) >= SIMILAR * F.greatest(size, other))


def least_difference() -> Column:
    """A lower bound of how many shingles x and y do not share: each flips one bit of the parity sketches."""
    return sum((F.bit_count(F.col(f"x.sketch{i}").bitwiseXOR(F.col(f"y.sketch{i}"))) for i in range(SKETCH // 64)), F.lit(0))


def linked(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (distinct shingles) and ``component`` of every row; null where a text has no words.

    Rows of one component are linked directly or through others. Repeated rows and equal texts are of one component.
    """
    docs = grouped(docs.select("doc_id", "text"))
    totals = corpus_totals(docs, shingle_counts, np.uint16)
    kind = dict(docs.dtypes)["doc_id"]
    known = stored(with_answers(docs, [(totals, np.uint16)], described, f"doc_id {kind}, size long, class long, shingles binary, regions array<long>, sketch array<long>"), "shingles")
    sets = known.where("shingles is not null").groupBy("class").agg(F.first("size").alias("size"), F.first("shingles").alias("shingles"))
    regions = known.where("regions is not null").select("class", "size", "regions").dropDuplicates(["class"]).select("class", "size", F.explode("regions").alias("region"))
    regions = stored(regions.join(distinct_regions(regions), "region"), "regions")
    stars = stored(measured(regions.where("class != pivot").select(F.col("class").alias("a"), F.col("pivot").alias("b")).distinct(), sets), "measured")
    final = components(stars.where("linked").select("a", "b"))
    away = stars.select(F.col("a").alias("class"), F.col("b").alias("pivot"), "distance")
    regions = regions.join(away, ["class", "pivot"], "left").select("region", "class", "size", F.coalesce("distance", F.lit(0.0)).alias("distance"))
    for turn in range(TURNS):
        regions = stored(mixed(regions, final), "regions")
        pivots = regions.groupBy("region").agg(F.min(F.struct(F.xxhash64("class", "region", F.lit(turn)), "class", "component", "size", "distance")).alias("pivot"))
        pairs = regions.join(pivots, "region").where("component != pivot.component").where(may_link("distance", "pivot.distance", "size", "pivot.size"))
        found = stored(measured(pairs.select(F.col("class").alias("a"), F.col("pivot.class").alias("b")).distinct(), sets).where("linked").select("a", "b"), "measured")
        if not found.take(1):
            break
        final = joined_by(found, final)
    regions = stored(mixed(regions.select("region", "class", "size", "distance"), final), "regions")
    sketches = known.where("sketch is not null").dropDuplicates(["class"]).select("class", *(F.col("sketch")[i].alias(f"sketch{i}") for i in range(SKETCH // 64)))
    regions = regions.join(sketches, "class")
    x, y = regions.alias("x"), regions.alias("y")
    rest = x.join(y, (F.col("x.region") == F.col("y.region")) & (F.col("x.component") < F.col("y.component")) & may_link("x.distance", "y.distance", "x.size", "y.size")
                  & (least_difference() * (100 + SIMILAR) <= (F.col("x.size") + F.col("y.size")) * (100 - SIMILAR)))
    found = stored(measured(rest.select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct(), sets).where("linked").select("a", "b"), "measured")
    if found.take(1):
        final = joined_by(found, final)
    label = F.coalesce("component", "class")
    return known.select("doc_id", "size", "class").join(final, "class", "left").select("doc_id", "size", F.when(F.col("size") > 0, label).alias("component"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns doc_id, n_shingles and component_id: the smallest doc_id that links lead to, itself included."""
    found = stored(linked(table(spark, tables_dir, "documents")), "near-copies")
    least = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "component", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their component; rows that repeat doc_id and text stay once.

    Of texts that share the smallest doc_id one stays, and a row without a doc_id only if no other has one.
    Rows without words are linked with nothing and stay.
    """
    key = F.struct(F.col("doc_id").isNull().alias("missing"), *(row_key()[name].alias(name) for name in ("doc_id", "digest")))
    found = stored(linked(docs.select(key.alias("doc_id"), "text")), "near-copies").where("component is not null")
    least = found.groupBy("component").agg(F.min("doc_id").alias("least"))
    copies = found.join(least, "component").where("doc_id != least").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, key == F.col("copy"), "left_anti").dropDuplicates(["doc_id", "text"])
