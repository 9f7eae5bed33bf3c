"""Phrases whose words stand together far more often than chance would have it, per language.

Texts are cut at punctuation into pieces and those into words. Phrases of two to ``LONGEST`` words are
counted in three scans, so that no rare phrase is ever written out:

1. every word and pair of words gets a Rabin-Karp fingerprint, cut out of one polynomial over all word
   hashes before it (``textblocks.prefix_polynomial``), and fingerprints are summed;
2. the same for longer phrases, but only where each pair in them is frequent;
3. what is left is looked up in the texts: equal fingerprints are checked word by word, and the phrase
   itself is the key of the last sum. Two phrases with one fingerprint can therefore not mix counts.

Frequent fingerprints reach the next scan as a bit table of fixed size (``BITS``). It may let a rare phrase
through, which the last sum sorts out, but never hides a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm import textblocks as tb
from panelspark.llm.documents import stored, table

#: A phrase counts from so many occurrences in its language.
AT_LEAST = 30
LONGEST = 4
#: A phrase gives way to a longer one that covers so many percent of its occurrences.
COVERED = 80
#: Phrases kept for each language.
TOP = 2000
#: Numerator of the score; a phrase whose halves never stand elsewhere gets half of it.
SCALE = 2_000_000
#: log2 of the bits in the table of frequent fingerprints (8 MB).
BITS = 26

BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))


class Words:
    """The words of a block of texts: where they stand, their hashes, and the piece and language that each belongs to."""

    def __init__(self, block: tb.Block):
        self.data = tb.LOWER[block.data]
        breaks = BREAKS[self.data]
        self.starts, self.ends, doc = tb.runs(~breaks & (self.data != 32) & (self.data != 9), block.offsets)
        self.hashes = tb.word_hashes(self.data, self.starts, self.ends)
        self.piece = np.cumsum(breaks, dtype=np.int32)[self.starts] + doc * (len(self.data) + 1) if len(doc) else doc
        self.lang = block.rows.column("lang_key").to_numpy().view(np.uint64)[doc]
        self.prefix, self.back = tb.prefix_polynomial(self.hashes)

    def fingerprints(self, length: int) -> np.ndarray:
        """Of each run of ``length`` words, by its first word; runs that leave their piece have one too, see ``whole``."""
        last = len(self.hashes) - length + 1
        if last <= 0:
            return np.zeros(0, np.uint64)
        own = (self.prefix[length:] - self.prefix[:last]) * self.back[:last]
        return tb.mix(own + self.lang[:last] * np.uint64(2 * length + 1))

    def whole(self, length: int) -> np.ndarray:
        """Whether the run of ``length`` words from each word on stays within one piece."""
        last = max(len(self.piece) - length + 1, 0)
        return self.piece[:last] == self.piece[length - 1 :]


def listed(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Whether the bit of each fingerprint is set."""
    place = fingerprints >> np.uint64(64 - BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def candidates(words: Words, length: int, known: np.ndarray | None) -> np.ndarray:
    """First words of the runs of ``length`` words that may be frequent: every pair of neighbours in them is in ``known``."""
    found = words.whole(length)
    if known is not None and length > 2:
        pairs = listed(known, words.fingerprints(2))
        for step in range(length - 1):
            found = found & pairs[step : step + len(found)]
    return np.flatnonzero(found)


def frequent(docs: DataFrame, lengths: Iterable[int], at_least: int, known: Broadcast | None = None) -> DataFrame:
    """Column ``fingerprint``: of all phrases with one of ``lengths`` that occur ``at_least`` times in a language."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tb.blocks(batches):
            words = Words(block)
            for length in lengths:
                at = candidates(words, length, known.value if known else None)
                found, n = np.unique(words.fingerprints(length)[at], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["fingerprint", "n"])

    counts = docs.mapInArrow(count, "fingerprint long, n long").groupBy("fingerprint").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= at_least).select("fingerprint")


def bit_table(fingerprints: DataFrame) -> np.ndarray:
    """The table that ``listed`` reads. Spark sets the bits; at most 2**(BITS - 6) rows of 64 bits come back."""
    place = F.shiftrightunsigned("fingerprint", 64 - BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - BITS}) & 63 as int))")
    rows = fingerprints.groupBy(F.shiftright(place, 6).alias("row")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (BITS - 6), np.uint64)
    bits[rows.column("row").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bits


def same_words(words: Words, at: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the words numbered ``at`` and ``other`` are spelled alike, compared eight bytes at a time."""
    view = tb.eights(words.data)
    length = words.ends[at] - words.starts[at]
    same = length == words.ends[other] - words.starts[other]
    todo, done = np.flatnonzero(same), 0
    while len(todo):
        left = length[todo] - done
        mask = np.where(left >= 8, ~np.uint64(0), (np.uint64(1) << (np.minimum(left, 7).astype(np.uint64) * np.uint64(8))) - np.uint64(1))
        a, b = (tb.loaded(view, words.starts[i[todo]] + done) for i in (at, other))
        equal = (a ^ b) & mask == 0
        same[todo] = equal
        done += 8
        todo = todo[equal & (left > 8)]
    return same


def spelled(words: Words, first: np.ndarray, length: int) -> pa.Array:
    """The phrases of ``length`` words that start at the words ``first``, their words joined by one space."""
    columns = []
    for step in range(length):
        used, place = np.unique(first + step, return_inverse=True)
        raw = pa.array([words.data[a:b].tobytes() for a, b in zip(words.starts[used].tolist(), words.ends[used].tolist())], pa.binary())
        columns.append(raw.take(pa.array(place)))
    return pc.binary_join_element_wise(*columns, b" ") if length > 1 else columns[0]


def phrases_of(block: tb.Block, known: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Rows (lang_key, words, phrase, n) of a block's phrases that may be frequent; a null phrase counts all words."""
    words = Words(block)
    names = ["lang_key", "words", "phrase", "n"]
    lang, n = np.unique(words.lang, return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array(lang.view(np.int64)), pa.array([1] * len(lang), pa.int32()), pa.nulls(len(lang), pa.string()), pa.array(n)], names)
    # Number words by their first occurrence with that hash, but a word that is spelled otherwise by itself.
    _, leader, group = np.unique(words.hashes, return_index=True, return_inverse=True)
    number = leader[group] if len(group) else group
    unlike = ~same_words(words, np.arange(len(number)), number)
    number = np.where(unlike, np.arange(len(number)), number)
    for length in range(1, longest + 1):
        at = candidates(words, length, known)
        found = words.fingerprints(length)[at]
        keep = listed(known, found)
        at, found = at[keep], found[keep]
        _, leader, group = np.unique(found, return_index=True, return_inverse=True)
        first = at[leader]
        same = words.lang[at] == words.lang[first[group]]
        for step in range(length):
            same &= number[at + step] == number[first[group] + step]
        # Occurrences that share a fingerprint but not the words stand for themselves.
        first = np.concatenate([first, at[~same]])
        n = np.concatenate([np.bincount(group[same], minlength=len(leader)), np.ones((~same).sum(), np.int64)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(words.lang[first].view(np.int64)), pa.array(np.full(len(first), length, np.int32)), spelled(words, first, length).cast(pa.string()), pa.array(n)], names)


def phrase_counts(docs: DataFrame, at_least: int = AT_LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Every word and phrase that occurs ``at_least`` times in its language (lang, words, phrase, n), and all words of each language (lang, n).

    Null texts count as empty, a null language as ``und``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("lang_key", F.xxhash64("lang"))
    pairs = stored(frequent(docs, (1, 2), at_least), "frequent-pairs")
    known = spark.sparkContext.broadcast(bit_table(pairs))
    if longest > 2:
        longer = frequent(docs, range(3, longest + 1), at_least, known)
        known = spark.sparkContext.broadcast(known.value | bit_table(longer))

    def write_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tb.blocks(batches):
            yield from phrases_of(block, known.value, longest)

    rows = docs.select("lang_key", "text").mapInArrow(write_out, "lang_key long, words int, phrase string, n long")
    sums = rows.groupBy("lang_key", "words", "phrase").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= at_least))
    names = docs.groupBy("lang").agg(F.first("lang_key").alias("lang_key"))
    sums = stored(sums.join(names, "lang_key").select("lang", "words", "phrase", "n"), "phrases")
    return sums.where("phrase is not null"), sums.where("phrase is null").select("lang", "n")


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two and more words with ``a`` (their count), and ``l``, ``r`` and ``score`` of the cut that binds least.

    The score of a cut is SCALE * a / (l + r), rounded down, where l and r count its two parts; ties go to the earliest cut.
    """
    parts = F.split("phrase", " ")
    cuts = counts.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), parts.alias("parts"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "words", "phrase", "a", "cut", F.array_join(F.slice("parts", F.lit(1), F.col("cut")), " ").alias("head"),
                       F.array_join(F.slice("parts", F.col("cut") + 1, F.col("words") - F.col("cut")), " ").alias("tail"))
    left = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    value = F.expr(f"cast(a as decimal(19, 0)) * {SCALE} div (cast(l as decimal(19, 0)) + r)")
    cuts = cuts.join(left, ["lang", "head"]).join(right, ["lang", "tail"]).withColumn("score", value)
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "words", "phrase", "a").agg(weakest).select("lang", "words", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def uncovered(found: DataFrame, covered: int = COVERED) -> DataFrame:
    """``found`` without phrases that stand inside a longer one in ``covered`` percent of their occurrences or more."""
    parts = F.split("phrase", " ")
    spans = found.where("words > 2").select("lang", "words", "a", parts.alias("parts"), F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
    spans = spans.select("lang", "a", "parts", "length", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("start"))
    inner = spans.groupBy("lang", F.array_join(F.slice("parts", F.col("start"), F.col("length")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    return found.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))).drop("longer")


def collocations(docs: DataFrame, at_least: int = AT_LEAST, longest: int = LONGEST, covered: int = COVERED, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score, then count, then spelling.

    Columns: lang, rank (from 1), phrase, a (occurrences), l and r (those of its two parts), n (all words
    of the language) and score. ``docs`` has text and lang; repeated rows count as often as they stand there.
    """
    counts, totals = phrase_counts(docs, at_least, longest)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = uncovered(scored(counts), covered).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of the documents table."""
    return collocations(table(spark, tables_dir, "documents"))
