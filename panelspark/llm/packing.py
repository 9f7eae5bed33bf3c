"""Documents packed into training sequences of a fixed length by best fit, under conflicts.

A sequence should not hold two copies of one text, nor be filled from one source. Every open bin
carries bitmaps of the duplicate clusters and of the sources in it (``PER_SOURCE`` bits for each
source). Bins are ordered by the room they have left; a piece looks for the least room that holds it
and goes on to the next larger until it meets a bin without conflict, or opens a new one.

Only lengths and keys travel. Documents are dealt into groups of about ``GROUP`` at random, and each
group is packed by one task; that a group is packed on its own costs at most its last, half-empty bins.
Longer documents are cut: each full length is a sequence of its own, the rest is packed.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.documents import table

#: Words in a sequence.
ROOM = 4096
GROUP = 8000
#: Pieces from one source that a sequence may hold.
PER_SOURCE = 8


class Bins:
    """Open bins by the room they have left; ``free`` has a bit for every room that some bin has."""

    def __init__(self, room: int) -> None:
        self.room, self.free, self.count = room, 0, 0
        self.by_room: dict[int, dict[int, tuple[int, int]]] = defaultdict(dict)

    def put(self, need: int, cluster: int, source: int) -> tuple[int, int]:
        """Place a piece; returns the bin and how much room was used before it.

        ``cluster`` is a bit, ``source`` the bits of its slots.
        """
        left = self.free >> need << need
        while left:
            room = (left & -left).bit_length() - 1
            for number, (clusters, sources) in self.by_room[room].items():
                if not clusters & cluster and sources & source != source:
                    del self.by_room[room][number]
                    if not self.by_room[room]:
                        self.free ^= 1 << room
                    return self.keep(number, room, need, clusters, sources, cluster, source)
            left &= left - 1
        self.count += 1
        return self.keep(self.count - 1, self.room, need, 0, 0, cluster, source)

    def keep(self, number: int, room: int, need: int, clusters: int, sources: int, cluster: int, source: int) -> tuple[int, int]:
        slot = source & ~sources
        if room > need:
            self.by_room[room - need][number] = (clusters | cluster, sources | (slot & -slot))
            self.free |= 1 << (room - need)
        return number, self.room - room


def pack(lengths: np.ndarray, clusters: np.ndarray, sources: np.ndarray, room: int = ROOM, per_source: int = PER_SOURCE) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece, longest first."""
    bins, placed, offset = Bins(room), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    repeated = np.bincount(clusters)[clusters] > 1
    bit = np.cumsum(np.bincount(clusters) > 1)  # only clusters of several pieces need a bit
    for i in np.lexsort((clusters, -lengths)).tolist():
        cluster = 1 << int(bit[clusters[i]]) if repeated[i] else 0
        placed[i], offset[i] = bins.put(int(lengths[i]), cluster, ((1 << per_source) - 1) << per_source * int(sources[i]))
    return placed, offset


def packed(docs: DataFrame, length: Column, cluster: Column, room: int = ROOM, group: int = GROUP, per_source: int = PER_SOURCE) -> DataFrame:
    """One row for each piece of a document in a sequence.

    Columns: ``sequence`` (its number), ``at`` (where the piece starts in it), doc_id, ``start`` (first
    unit of the document in the piece) and ``length``. Documents of length 0 or null have one row
    with a null sequence. Null sources count as one source.
    """
    groups = max(1, -(-docs.count() // group))
    rows = docs.select("doc_id", F.coalesce(length.cast("long"), F.lit(0)).alias("size"), cluster.alias("cluster"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "cluster", F.lit(3)), F.lit(groups)))
    kind = dict(docs.dtypes)["doc_id"]

    def place(piece: pa.Table) -> pa.Table:
        size = piece.column("size").to_numpy()
        clusters = np.unique(piece.column("cluster").to_numpy(), return_inverse=True)[1]
        sources = np.unique(np.array(piece.column("source").to_pylist(), object), return_inverse=True)[1]
        full, rest = size // room, size % room
        some = np.flatnonzero(rest)
        bins, at = pack(rest[some], clusters[some], sources[some], room, per_source)
        whole = np.repeat(np.arange(len(size)), full)
        nth = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
        none = np.flatnonzero(size == 0)
        first = int(bins.max()) + 1 if len(bins) else 0
        row = np.concatenate([some, whole, none])
        number = np.concatenate([bins, first + np.arange(len(whole)), np.zeros(len(none), np.int64)])
        part = piece.column("part")[0].as_py()
        return pa.table({
            "sequence": pa.array(number * groups + part, pa.int64(), mask=np.arange(len(row)) >= len(some) + len(whole)),
            "at": pa.array(np.concatenate([at, np.zeros(len(whole) + len(none), np.int64)])),
            "doc_id": piece.column("doc_id").combine_chunks().take(pa.array(row)),
            "start": pa.array(np.concatenate([full[some] * room, nth * room, np.zeros(len(none), np.int64)])),
            "length": pa.array(np.concatenate([rest[some], np.full(len(whole), room), np.zeros(len(none), np.int64)])),
        })

    return rows.groupBy("part").applyInArrow(place, f"sequence long, at long, doc_id {kind}, start long, length long")


def word_count() -> Column:
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents, measured in words; texts equal but for case are copies of each other."""
    return packed(table(spark, tables_dir, "documents"), word_count(), F.xxhash64(F.lower("text")))
