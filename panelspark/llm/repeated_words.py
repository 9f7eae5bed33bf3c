"""Long repeats of words, found by recompression and removed but for their first occurrence.

Every text is a row of symbols, at first its words. A run of one word becomes one symbol; then, for
``LEVELS`` rounds, neighbours are paired where the left name's hash is even and the right one's odd. A new
symbol is named by the names in it, so equal names mean equal words everywhere, without a common
dictionary. Whether two neighbours pair depends on them alone: two equal stretches are cut alike but
for a few words at either end, and a window of ``WINDOW`` words always has its middle ``CORE`` words in
symbols that every other occurrence has, too.

Symbols found only once in the corpus therefore rule out all windows around them. The remaining
windows are compared by hash, each group of documents sending every distinct one once, with the first
document that has it; the answer is whether that occurrence is the first of all.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelspark.llm import textblocks as tb
from panelspark.llm.documents import partitions, stored, table
from panelspark.llm.totals import ANSWER, answered, corpus_totals, dealt, grouped, joined, with_answers

WINDOW = 20
#: Rounds of pairing; a symbol holds up to 2 ** LEVELS words, and as many may be cut otherwise at an end.
LEVELS = 3
CORE = WINDOW - 2 * 2**LEVELS


def symbols(word: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and name of every symbol after all rounds, and whether it is a run."""
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    run = np.diff(np.append(first, len(word))) > 1
    name = word[first]
    for _ in range(LEVELS):
        if len(first) < 2:
            break
        odd = (tb.mix(name) & np.uint64(1)).astype(bool)
        pair = ~odd[:-1] & odd[1:] & ~run[:-1] & ~run[1:] & (doc[first[1:]] == doc[first[:-1]])
        left = np.flatnonzero(pair)
        name = name.copy()
        name[left] = tb.mix(name[left] * tb.WINDOW_BASE + name[left + 1])
        keep = np.ones(len(first), bool)
        keep[left + 1] = False
        first, name, run = first[keep], name[keep], run[keep]
    return first, name, run


def parsed(block: tb.Block) -> tuple[np.ndarray, ...]:
    starts, ends, doc = tb.words(block.data, block.offsets)
    word = tb.word_hashes(block.data, starts, ends)
    return starts, ends, doc, word, *symbols(word, doc)


def symbol_counts(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct symbols; a run counts twice, since it may hold two equal windows."""
    *_, name, run = parsed(block)
    keys, place = np.unique(name, return_inverse=True)
    return keys, np.bincount(place, 1 + run, len(keys))


def candidates(block: tb.Block, totals: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
    """The parsed block; first word and hash of every window whose middle symbols all repeat."""
    found = parsed(block)
    _, _, doc, word, first, name, _ = found
    hashes = tb.window_hashes(word, WINDOW)
    if not len(hashes):
        return found, np.zeros(0, np.int64), hashes
    repeated = np.repeat(totals[np.searchsorted(np.unique(name), name)] > 1, np.diff(np.append(first, len(word))))
    middle = (WINDOW - CORE) // 2
    good = doc[: len(hashes)] == doc[WINDOW - 1 :]
    for at in range(middle, middle + CORE):
        good &= repeated[at : at + len(hashes)]
    at = np.flatnonzero(good)
    return found, at, hashes[at]


def by_document(block: tb.Block) -> np.ndarray:
    """Rank of each row of a block by doc_id, nulls first, rows of one doc_id in their order."""
    ids = block.rows.column("doc_id").to_pandas()
    order = np.argsort(ids.fillna(ids.min() - 1 if ids.notna().any() else 0).to_numpy().astype(np.int64), kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank


def distinct_windows(block: tb.Block, at: np.ndarray, hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes and, for each, which of ``at`` is its first occurrence in the group."""
    order = np.lexsort((at, by_document(block)[doc[at]]))
    keys, first = np.unique(hashes[order], return_index=True)
    return keys, order[first]


def numbers(block: tb.Block) -> np.ndarray:
    """doc_id of each row as an integer to order by; null comes before all."""
    return block.rows.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row's words but those in a window that starts earlier, in the same or a smaller doc_id.

    Columns: doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by a space). Null and
    blank texts have no words. Of rows that share a doc_id, one (always the same) counts as earlier.
    """
    docs = grouped(docs.select("doc_id", "text"))
    ranges = partitions(docs.sparkSession)
    totals = stored(corpus_totals(docs, symbol_counts, np.uint8), "symbols")

    def ask(block: tb.Block, totals: np.ndarray) -> pa.Table:
        (_, _, doc, *_), at, hashes = candidates(block, totals)
        keys, first = distinct_windows(block, at, hashes, doc)
        return dealt(block.rows.column("part")[0].as_py(), keys, ranges, keys=keys, docs=numbers(block)[doc[at[first]]])

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        (keys, lengths), ids = joined(table, "keys", np.uint64), joined(table, "docs", np.int64)[0]
        order = np.lexsort((ids, keys))
        new = np.ones(len(order), bool)
        new[1:] = keys[order][1:] != keys[order][:-1]
        first = np.zeros(len(keys), np.uint8)
        first[order[new]] = 1
        return answered(table, first, lengths)

    def remove(block: tb.Block, totals: np.ndarray, leads: np.ndarray) -> pa.Table:
        (starts, ends, doc, *_), at, hashes = candidates(block, totals)
        _, first = distinct_windows(block, at, hashes, doc)
        again = np.ones(len(at), bool)
        again[first[leads == 1]] = False
        cover = np.zeros(len(starts) + WINDOW + 1, np.int32)
        np.add.at(cover, at[again], 1)
        np.add.at(cover, at[again] + WINDOW, -1)
        kept = np.cumsum(cover)[: len(starts)] == 0
        return digest(block, starts, ends, doc, kept)

    first = with_answers(docs, [(totals, np.uint8)], ask, "part int, range int, keys binary, docs binary").groupBy("range").applyInArrow(answer, ANSWER)
    return with_answers(docs, [(totals, np.uint8), (first, np.uint8)], remove, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_removed long, kept_sha256 string")


def digest(block: tb.Block, starts: np.ndarray, ends: np.ndarray, doc: np.ndarray, kept: np.ndarray) -> pa.Table:
    """Word counts and the hash of each row's kept words, joined by a space."""
    size = block.rows.num_rows
    count = np.bincount(doc, minlength=size)
    starts, ends, of = starts[kept], ends[kept], doc[kept]
    text = np.append(block.data, np.uint8(32))
    inside = np.zeros(len(text) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    taken = np.cumsum(inside[:-1]) > 0
    between = ends[:-1][of[1:] == of[:-1]]
    text[between] = 32
    taken[between] = True
    cuts = np.concatenate([[0], np.cumsum(taken[:-1])])[block.offsets]
    text = text[:-1][taken[:-1]].tobytes()
    return pa.table({
        "doc_id": block.rows.column("doc_id"), "n_words": pa.array(count), "n_removed": pa.array(count - np.bincount(of, minlength=size)),
        "kept_sha256": pa.array([hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])]),
    })


def repeated_word_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document the words of 20-word windows that occur earlier in the corpus."""
    return without_repeats(table(spark, tables_dir, "documents"))
