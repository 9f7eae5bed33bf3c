"""Corpus-wide totals of hashed items (n-grams, shingles, symbols), brought back to where the texts are.

Documents are dealt into groups of a few megabytes by a hash of doc_id. Each group sends its distinct
items once, with counts, to the task that owns their range of hashes; the task adds up the counts and
sends each group its totals, in the order in which the items came. A frequent item therefore costs
one entry a group, not one an occurrence, and a total costs a few bytes. Items travel packed in numpy
arrays, one row for each group and range. Items are named by 32 bits within their range, so about one
rare item in a thousand may share another's total.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm import textblocks as tb
from panelspark.llm.documents import partitions

#: Groups for each shuffle partition. A group sends one row to each range, so fewer, larger groups mean fewer rows.
GROUPS = 4

#: From one group's documents: distinct item hashes in ascending order, and their counts.
Items = Callable[[tb.Block], tuple[np.ndarray, np.ndarray]]


def grouped(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``part``, the group that a row belongs to."""
    groups = partitions(docs.sparkSession) * GROUPS
    return docs.withColumn("part", F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(groups)).cast("int"))


def whole(table: pa.Table) -> tb.Block | None:
    """A group's rows as one block."""
    if not table.num_rows:
        return None
    return next(tb.blocks(table.combine_chunks().to_batches(), size=1 << 62))


def range_width(ranges: int) -> int:
    return (1 << 64) // ranges + 1


def packed(values: np.ndarray, rising: bool = False) -> bytes:
    """An array as compressed bytes; the bytes of numbers go by significance, since the high ones hardly vary.

    Rising numbers are kept as the steps between them.
    """
    plain = np.ascontiguousarray(np.diff(values, prepend=values.dtype.type(0)) if rising else values)
    if plain.itemsize > 1:
        plain = np.ascontiguousarray(plain.view(np.uint8).reshape(-1, plain.itemsize).T)
    plain = plain.tobytes()
    return len(plain).to_bytes(8, "little") + pa.compress(plain, codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The flat array that ``packed`` was given."""
    plain = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd"), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(plain.reshape(size, -1).T).view(kind).ravel() if size > 1 else plain.view(kind)


def dealt(part: int, keys: np.ndarray, ranges: int, /, **values: np.ndarray) -> pa.Table:
    """Ascending keys of a group cut into one row for each range, every column of ``values`` packed as bytes.

    A column has one entry, or one row of entries, for each key. One named ``keys`` must rise within a range.
    """
    owner = (keys // np.uint64(range_width(ranges))).astype(np.int64)
    ends = np.searchsorted(owner, np.arange(ranges + 1))
    used = np.flatnonzero(np.diff(ends))
    columns = {name: pa.array([packed(column[ends[i] : ends[i + 1]], name == "keys") for i in used], pa.binary()) for name, column in values.items()}
    return pa.table({"part": pa.array([part] * len(used), pa.int32()), "range": pa.array(used, pa.int32()), **columns})


def joined(table: pa.Table, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """A packed column of all rows, end to end, and how many numbers each row had."""
    rows = [unpacked(x, kind) for x in table.column(name).to_pylist()]
    if name == "keys":
        rows = [np.cumsum(x, dtype=kind) for x in rows]
    return np.concatenate(rows), np.array([len(x) for x in rows])


def answered(table: pa.Table, answer: np.ndarray, lengths: np.ndarray) -> pa.Table:
    """Answers to all keys of a range, cut back into the rows in which the keys came."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return table.select(["part", "range"]).append_column("answer", pa.array([packed(answer[a:b]) for a, b in zip(ends, ends[1:])], pa.binary()))


def corpus_totals(docs: DataFrame, items: Items, kind: type = np.uint32) -> DataFrame:
    """Rows (part, range, answer): for each group, the corpus-wide totals of its items.

    ``docs`` comes from ``grouped``. Totals are packed as ``kind`` and stop at its largest number.
    """
    ranges = partitions(docs.sparkSession)
    width = range_width(ranges)

    def ask(table: pa.Table) -> pa.Table:
        keys, counts = items(whole(table))
        rest = (keys % np.uint64(width) // np.uint64((width >> 32) + 1)).astype(np.uint32)
        return dealt(table.column("part")[0].as_py(), keys, ranges, keys=rest, counts=counts.astype(np.uint32))

    def add(table: pa.Table) -> pa.Table:
        keys, lengths = joined(table, "keys", np.uint32)
        _, place = np.unique(keys, return_inverse=True)
        totals = np.minimum(np.bincount(place, joined(table, "counts", np.uint32)[0]), np.iinfo(kind).max).astype(kind)[place]
        return answered(table, totals, lengths)

    asked = docs.groupBy("part").applyInArrow(ask, "part int, range int, keys binary, counts binary")
    return asked.groupBy("range").applyInArrow(add, ANSWER)


#: Schema of answers that go back to the groups.
ANSWER = "part int, range int, answer binary"


def with_answers(docs: DataFrame, answers: list[tuple[DataFrame, type]], work: Callable[..., pa.Table], schema: str) -> DataFrame:
    """Run ``work(block, answer, ...)`` on every group's documents and its answers, each in the order of the keys asked."""
    every, kinds = None, [kind for _, kind in answers]
    for number, (rows, _) in enumerate(answers):
        rows = rows.withColumn("question", F.lit(number))
        every = rows if every is None else every.unionByName(rows)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = sorted(zip(right.column("question").to_pylist(), right.column("range").to_pylist(), right.column("answer").to_pylist()))
        found = [np.concatenate([np.zeros(0, kind), *(unpacked(x, kind).reshape(-1) for question, _, x in rows if question == number)]) for number, kind in enumerate(kinds)]
        return work(whole(left), *found)

    return docs.groupBy("part").cogroup(every.groupBy("part")).applyInArrow(run, schema)
