"""Repeated byte strings, found in suffix arrays and removed but for their first occurrence.

Every window of ``WINDOW`` bytes has an anchor, the position whose next eight bytes hash lowest among
those from which ``KEY`` bytes fit into the window. Equal windows have equal anchors, so windows can be
compared where their anchors meet, and windows whose anchor occurs once in the corpus are unique. A run
of windows with one anchor travels as one string, and each group of documents sends a distinct one once.

Where anchors meet, the strings are put into an enhanced suffix array: sorted by what follows the
anchor, with the length of the common prefix of neighbours, and again by what precedes it. Cut at a
depth, the common prefixes fall into the intervals of a tree, each holding all occurrences of one
string; members of an interval that also agree to the left form a repeat group. All windows of a
group but the first in the corpus are repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelspark.llm import textblocks as tb
from panelspark.llm.documents import partitions, stored, table
from panelspark.llm.repeated_words import by_document, numbers
from panelspark.llm.totals import ANSWER, answered, corpus_totals, dealt, grouped, joined, with_answers

WINDOW = 100
KEY = 24
#: Most bytes before the anchor in a window.
BEFORE = WINDOW - KEY
#: Bytes of the answer for one string: a bit for each distance from window start to anchor.
ANSWER_BYTES = BEFORE // 8 + 1


def anchors(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor, first and last window start, document, and the hash of the anchor's bytes."""
    data, offsets = block.data, block.offsets
    count = len(data) - WINDOW + 1
    none = np.zeros(0, np.int64)
    if count <= 0:
        return none, none, none, none, none.astype(np.uint64)
    view = tb.eights(data)
    bits = np.uint64(len(data).bit_length())
    order = np.ascontiguousarray(view[: len(data)]).view("<u8").ravel() * tb.MIX
    order ^= order >> np.uint64(32)
    order *= tb.MIX2
    order = order >> bits << bits | np.arange(len(data), dtype=np.uint64)  # ties: the leftmost
    width, span = 1, BEFORE + 1
    while width * 2 <= span:
        order = np.minimum(order[:-width], order[width:])
        width *= 2
    if span > width:
        order = np.minimum(order[: len(order) - span + width], order[span - width :])
    anchor = (order[:count] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    length = np.diff(offsets)
    valid = np.zeros(len(data) + 1, np.int32)
    long = length >= WINDOW
    np.add.at(valid, offsets[:-1][long], 1)
    np.add.at(valid, offsets[1:][long] - WINDOW + 1, -1)
    start = np.flatnonzero(np.cumsum(valid)[:count])
    if not len(start):
        return none, none, none, none, none.astype(np.uint64)
    anchor = anchor[start]
    new = np.ones(len(start), bool)
    new[1:] = anchor[1:] != anchor[:-1]
    first = np.flatnonzero(new)
    anchor, low, high = anchor[first], start[first], start[np.append(first[1:], len(start)) - 1]
    key = np.zeros(len(anchor), np.uint64)
    for at in range(0, KEY, 8):
        key = tb.mix(key + tb.loaded(view, anchor + at) + tb.WINDOW_BASE)
    return anchor, low, high, np.searchsorted(offsets, low, "right") - 1, key


def anchor_counts(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(anchors(block)[-1], return_counts=True)


def repeated(block: tb.Block, totals: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Runs whose anchor occurs again, and the first in the group of each distinct string, by anchor hash."""
    found = anchors(block)
    key = found[-1]
    kept = totals[np.searchsorted(np.unique(key), key)] > 1 if len(key) else np.zeros(0, bool)
    anchor, low, high, doc, key = (x[kept] for x in found)
    same = tb.mix(tb.word_hashes(block.data, low, high + WINDOW) + (anchor - low).astype(np.uint64))
    order = np.lexsort((low, by_document(block)[doc], same, key))
    new = np.ones(len(order), bool)
    new[1:] = (same[order][1:] != same[order][:-1]) | (key[order][1:] != key[order][:-1])
    return (anchor, low, high, doc, key), order[new]


def classes(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of equally long rows and the length of the prefix that each shares with the one before."""
    wide = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    wide[:, : strings.shape[1]] = strings
    order = np.lexsort(wide.view(">u8").T[::-1])
    rows = strings[order]
    common = np.zeros(len(order), np.int64)
    differ = rows[1:] != rows[:-1]
    common[1:] = np.where(differ.any(1), differ.argmax(1), strings.shape[1])
    return order, common


def repeat_groups(after: np.ndarray, before: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For strings in corpus order, a matrix: is the window that starts so many bytes before the anchor a repeat?

    ``after`` holds the bytes from the anchor on, ``before`` those before it, nearest first; windows
    start ``low`` to ``high`` bytes before it.
    """
    again = np.zeros((len(after), BEFORE + 1), bool)
    right, right_common = classes(after)
    left, left_common = classes(before)
    to_right, to_left = np.empty(len(after), np.int64), np.empty(len(after), np.int64)
    for back in range(BEFORE + 1):
        to_right[right] = np.cumsum(right_common < WINDOW - back)
        to_left[left] = np.cumsum(left_common < back)
        members = np.flatnonzero((low <= back) & (back <= high))
        group = to_right[members] * (len(after) + 1) + to_left[members]
        later = np.ones(len(members), bool)
        later[np.unique(group, return_index=True)[1]] = False
        again[members[later], back] = True
    return again


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row's bytes but those in a window that starts earlier, in the same or a smaller doc_id.

    Columns: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256. Null texts are
    empty. Of rows that share a doc_id, one (always the same) counts as earlier.
    """
    docs = grouped(docs.select("doc_id", "text"))
    ranges = partitions(docs.sparkSession)
    totals = stored(corpus_totals(docs, anchor_counts, np.uint8), "anchors")

    def ask(block: tb.Block, totals: np.ndarray) -> pa.Table:
        (anchor, low, high, doc, key), first = repeated(block, totals)
        anchor, low, high, doc, key = (x[first] for x in (anchor, low, high, doc, key))
        padded = np.concatenate([np.zeros(BEFORE, np.uint8), block.data, np.zeros(WINDOW, np.uint8)])
        place = np.arange(-BEFORE, WINDOW)
        strings = np.lib.stride_tricks.as_strided(padded, (len(block.data) + 1, BEFORE + WINDOW), (1, 1))[anchor]
        strings = np.where((place >= (low - anchor)[:, None]) & (place < (high - anchor)[:, None] + WINDOW), strings, np.uint8(0))
        return dealt(block.rows.column("part")[0].as_py(), key, ranges, strings=strings, docs=numbers(block)[doc], starts=low,
                     backs=np.stack([anchor - high, anchor - low], 1).astype(np.uint8))

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        strings = joined(table, "strings", np.uint8)[0].reshape(-1, BEFORE + WINDOW)
        backs, lengths = joined(table, "backs", np.uint8)
        backs = backs.reshape(-1, 2)
        order = np.lexsort((joined(table, "starts", np.int64)[0], joined(table, "docs", np.int64)[0]))
        again = np.empty((len(strings), BEFORE + 1), bool)
        again[order] = repeat_groups(strings[order, BEFORE:], strings[order, BEFORE - 1 :: -1] if BEFORE else strings[order, :0], backs[order, 0], backs[order, 1])
        return answered(table, np.packbits(again, axis=1), lengths // 2)

    def remove(block: tb.Block, totals: np.ndarray, again: np.ndarray) -> pa.Table:
        (anchor, low, high, _, _), first = repeated(block, totals)
        bits = np.ones((len(anchor), BEFORE + 1), bool)
        bits[first] = np.unpackbits(again.reshape(-1, ANSWER_BYTES), axis=1, count=BEFORE + 1).astype(bool)
        length = high - low + 1
        run = np.repeat(np.arange(len(anchor)), length)
        start = np.arange(len(run)) - np.repeat(np.cumsum(length) - length, length) + low[run]
        start = start[bits[run, anchor[run] - start]]
        cover = np.bincount(start, minlength=len(block.data) + 1) - np.bincount(start + WINDOW, minlength=len(block.data) + 1)[: len(block.data) + 1]
        return digest(block, np.cumsum(cover)[: len(block.data)] > 0)

    schema = "part int, range int, strings binary, docs binary, starts binary, backs binary"
    first = with_answers(docs, [(totals, np.uint8)], ask, schema).groupBy("range").applyInArrow(answer, ANSWER)
    return with_answers(docs, [(totals, np.uint8), (first, np.uint8)], remove, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def digest(block: tb.Block, removed: np.ndarray) -> pa.Table:
    """Byte counts and the hash of each row's remaining bytes."""
    size = block.rows.num_rows
    gone = np.concatenate([[0], np.cumsum(removed)])[block.offsets]
    spans = np.bincount(tb.runs(removed, block.offsets)[2], minlength=size)
    cuts = block.offsets - gone
    text = block.data[~removed].tobytes()
    return pa.table({
        "doc_id": block.rows.column("doc_id"), "n_bytes": pa.array(np.diff(block.offsets)), "n_removed": pa.array(np.diff(gone)), "n_spans": pa.array(spans),
        "kept_sha256": pa.array([hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])]),
    })


def repeated_byte_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document the bytes of 100-byte strings that occur earlier in the corpus."""
    return without_repeats(table(spark, tables_dir, "documents"))
