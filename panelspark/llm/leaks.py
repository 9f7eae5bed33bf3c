"""Benchmark questions found in documents, also with other numbers, names or units.

Texts are cut into tokens and turned into templates: numbers, names (runs of capitalised words within a
sentence) and units after a number become typed placeholders. Windows of ``WINDOW`` tokens are hashed and looked up
among those of the benchmark, once as they stand and once as templates. A question counts as leaked if
the share of its own windows found in one document reaches ``SIMILAR``, or that of its template windows
with consistent slots. Questions shorter than a window count if all their tokens stand in a row.
Slots are consistent if, along one alignment, a value of the question always stands for the same value in
the document. That is what a question with new parameters looks like, and what a chance mix of
placeholders does not.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import textblocks as tb
from panelspark.llm.documents import table

WINDOW = 5
SIMILAR = 0.75
#: Literal tokens that a window needs, so that placeholders alone match nothing.
LITERAL = 2
#: Benchmark questions compared in one pass over the documents; further ones take further passages.
ITEMS_AT_ONCE = 50_000
#: Units of measurement that stand after a number.
UNITS = (
    "mm cm m km in ft yd mi miles feet inches metres meters g kg mg t lb lbs oz tons grams l ml litres liters gallons "
    "s sec seconds min minutes h hours days weeks months years kmh mph usd eur dollars euros cents percent pounds"
).split()

#: Template hashes of placeholders.
NUMBER, UNIT, NAME = np.uint64(1), np.uint64(2), np.uint64(3)
LETTER, DIGIT, MARK = 1, 2, 4
KIND = np.array([
    DIGIT if 48 <= b <= 57 else LETTER if b >= 128 or 65 <= b <= 90 or 97 <= b <= 122 else MARK if b in b".!?:\n" else 0 for b in range(256)
], np.uint8)


#: Code points of scripts written without spaces, first and last: Thai to Tibetan, Burmese, Khmer, Han and kana.
UNSPACED = np.array([(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x312F), (0x31A0, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)])
#: Code points of the marks between their sentences and words, and of full-width ones.
BREAKS = np.array([(0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0x30FB, 0x30FB), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)])


class Tokens(NamedTuple):
    """Tokens of a block: their document, template hash, own hash, and whether a placeholder stands for them."""

    doc: np.ndarray
    template: np.ndarray
    value: np.ndarray
    slot: np.ndarray


def hashed(words: Iterable[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = tb.words(data, np.array([0, len(data)]))
    return np.sort(tb.word_hashes(data, starts, ends))


UNIT_HASHES = hashed(UNITS)


def within(codes: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Which code points lie in one of the ascending ranges."""
    place = np.searchsorted(ranges[:, 0], codes, "right") - 1
    return (place >= 0) & (codes <= ranges[place, 1])


def long_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length in bytes and code point of every character of three or four bytes."""
    at = np.flatnonzero(data >= 0xE0)
    four = data[at] >= 0xF0
    part = np.append(data, np.zeros(3, np.uint8))[at[:, None] + np.arange(4)].astype(np.int64) & 63
    code = (part[:, 0] & 15) << 12 | part[:, 1] << 6 | part[:, 2]
    return at, 3 + four, np.where(four, (part[:, 0] & 7) << 18 | part[:, 1] << 12 | part[:, 2] << 6 | part[:, 3], code)


def tokens(block: tb.Block) -> Tokens:
    """Cut texts at everything but letters and digits; points and commas within numbers stay.

    Every character of a script without spaces is a token.
    """
    kind = KIND[block.data]
    inside = (kind & (LETTER | DIGIT)) > 0
    digit = kind == DIGIT
    point = (block.data == 44) | (block.data == 46)
    if len(point) > 2:
        inside[1:-1] |= point[1:-1] & digit[:-2] & digit[2:]
    at, length, code = long_characters(block.data)
    if len(at):
        mark, alone = within(code, BREAKS), within(code, UNSPACED)
        for step in range(3):
            inside[at[mark] + step] = False
        cuts = np.unique(np.concatenate([block.offsets, at[alone], (at + length)[alone]]))
        starts, ends, _ = tb.runs(inside, cuts)
        doc = np.searchsorted(block.offsets, starts, "right") - 1
    else:
        starts, ends, doc = tb.runs(inside, block.offsets)
    value = tb.word_hashes(tb.LOWER[block.data], starts, ends)
    if not len(starts):
        return Tokens(doc, value, value, np.zeros(0, bool))
    number = digit[starts]
    stops = np.cumsum((kind == MARK) & ~inside)
    opens = np.ones(len(starts), bool)
    opens[1:] = (doc[1:] != doc[:-1]) | (stops[starts[1:]] > stops[ends[:-1] - 1])
    first = block.data[starts]
    name = ~opens & (first >= 65) & (first <= 90)
    unit = np.zeros(len(starts), bool)
    after = np.flatnonzero(number[:-1]) + 1
    unit[after] = (doc[after] == doc[after - 1]) & np.isin(value[after], UNIT_HASHES)
    template = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, value)))
    return Tokens(doc, template, value, number | unit | name)


def windows(found: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """First token and hash of every template window that lies in one document and has enough literal tokens."""
    first, hashes = own_windows(found.doc, found.template)
    slots = np.concatenate([[0], np.cumsum(found.slot)])
    usable = slots[first + WINDOW] - slots[first] <= WINDOW - LITERAL
    return first[usable], hashes[usable]


def names_joined(found: Tokens) -> Tokens:
    """Tokens with every run of adjacent names as one, so that a name may give way to a longer or shorter one."""
    name = found.template == NAME
    joined = np.zeros(len(name), bool)
    joined[1:] = name[1:] & name[:-1] & (found.doc[1:] == found.doc[:-1])
    if not joined.any():
        return found
    first = np.flatnonzero(~joined)
    place = np.arange(len(name)) - np.repeat(first, np.diff(first, append=len(name)))
    part = np.where(joined, tb.mix(found.value + place.astype(np.uint64) * tb.WINDOW_BASE), found.value)
    return Tokens(found.doc[first], found.template[first], np.add.reduceat(part, first), found.slot[first])


def own_windows(doc: np.ndarray, items: np.ndarray, length: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """First token and hash of every window of ``length`` items that lies in one document."""
    hashes = tb.window_hashes(items, length)
    first = np.flatnonzero(doc[: len(hashes)] == doc[length - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    return first, hashes[first]


class Index(NamedTuple):
    """Windows of the questions by hash: their first token, their question, distinct windows by question, and a coarse filter."""

    hashes: np.ndarray
    first: np.ndarray
    item: np.ndarray
    total: np.ndarray
    seen: np.ndarray


def index(doc: np.ndarray, first: np.ndarray, hashes: np.ndarray, questions: int) -> Index:
    order = np.lexsort((doc[first], hashes))
    first, hashes = first[order], hashes[order]
    item = doc[first]
    new = np.ones(len(first), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (item[1:] != item[:-1])
    seen = np.zeros(1 << 24, bool)
    seen[hashes >> np.uint64(40)] = True
    return Index(hashes, first, item, np.bincount(item[new], minlength=questions), seen)


def hits(known: Index, doc: np.ndarray, at: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Document, question, matched entries of the index and their places in the text, where enough windows match."""
    near = known.seen[keys >> np.uint64(40)]
    at, keys = at[near], keys[near]
    low = np.searchsorted(known.hashes, keys)
    count = np.searchsorted(known.hashes, keys, "right") - low
    match = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    there = np.repeat(at, count)
    if not len(there):
        return
    pair = doc[there] * len(known.total) + known.item[match]
    order = np.argsort(pair, kind="stable")
    begins = np.flatnonzero(np.diff(pair[order], prepend=-1))
    ends = np.append(begins[1:], len(order))
    enough = ends - begins >= SIMILAR * known.total[known.item[match[order[begins]]]]
    for begin, end in zip(begins[enough].tolist(), ends[enough].tolist()):
        members = order[begin:end]
        yield int(doc[there[members[0]]]), int(known.item[match[members[0]]]), match[members], there[members]


def consistent(question: Tokens, text: Tokens, at: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Which matched windows (token in the question, token in the text) hold no slot with conflicting values.

    A slot conflicts if its value in the question stands for several values along one alignment.
    Several values of the question may become the same one.
    """
    good = np.ones(len(at), bool)
    for shift in np.unique(there - at):
        on = np.flatnonzero(there - at == shift)
        spots = at[on][:, None] + np.arange(WINDOW)
        slot, value = question.slot[spots], question.value[spots]
        pairs = set(zip(value[slot].tolist(), text.value[spots + shift][slot].tolist()))
        times = Counter(a for a, _ in pairs)
        several = np.array([a for a, n in times.items() if n > 1], np.uint64)
        good[on] = ~(slot & np.isin(value, several)).any(axis=1)
    return good


def differing(question: Tokens, text: Tokens, at: np.ndarray, there: np.ndarray) -> int:
    """Tokens of a question that stand unchanged on none of the alignments on which its windows match."""
    spots = np.arange(np.searchsorted(question.doc, question.doc[at[0]]), np.searchsorted(question.doc, question.doc[at[0]], "right"))
    begin, end = np.searchsorted(text.doc, text.doc[there[0]]), np.searchsorted(text.doc, text.doc[there[0]], "right")
    same = np.zeros(len(spots), bool)
    for shift in np.unique(there - at):
        inside = (spots + shift >= begin) & (spots + shift < end)
        same[inside] |= question.value[spots[inside]] == text.value[spots[inside] + shift]
    return int((~same).sum())


def found_in(docs: DataFrame, questions: pa.RecordBatch) -> DataFrame:
    """Leaks of a bounded set of questions (item_id, text): doc_id, item_id, share of windows found, changed tokens."""
    ids = questions.column("item_id").to_pylist()

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = tokens(next(tb.blocks([questions], size=1 << 62)))
        model = names_joined(asked)
        templates = index(model.doc, *windows(model), len(ids))
        sizes = np.minimum(np.bincount(asked.doc, minlength=len(ids)), WINDOW)
        copies = {}
        for length in np.unique(sizes[sizes > 0]).tolist():
            first, hashes = own_windows(asked.doc, asked.value, length)
            whole = sizes[asked.doc[first]] == length
            copies[length] = index(asked.doc, first[whole], hashes[whole], len(ids))
        for block in tb.blocks(batches):
            text = tokens(block)
            found = {}
            for length, known in copies.items():
                for d, q, match, there in hits(known, text.doc, *own_windows(text.doc, text.value, length)):
                    share = len(np.unique(known.hashes[match])) / known.total[q]
                    if share >= SIMILAR:
                        found[d, q] = share, differing(asked, text, known.first[match], there)
            text = names_joined(text)
            for d, q, match, there in hits(templates, text.doc, *windows(text)):
                if (d, q) in found:
                    continue
                kept = consistent(model, text, templates.first[match], there)
                share = len(np.unique(templates.hashes[match[kept]])) / templates.total[q]
                if share >= SIMILAR:
                    found[d, q] = share, differing(model, text, templates.first[match[kept]], there[kept])
            if found:
                doc, question = zip(*found)
                share, changed = zip(*found.values())
                yield pa.RecordBatch.from_arrays([tb.ids(block.rows).take(pa.array(doc)), pa.array([ids[q] for q in question], questions.schema.field("item_id").type), pa.array(share, pa.float64()), pa.array(changed, pa.int64())], ["doc_id", "item_id", "share", "changed"])

    types = {**dict(docs.dtypes), "item_id": "long" if pa.types.is_integer(questions.schema.field("item_id").type) else "string"}
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {types['doc_id']}, item_id {types['item_id']}, share double, changed long")


def leaks(docs: DataFrame, benchmark: DataFrame, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """One row for each document and benchmark question that it holds: doc_id, item_id, share, changed.

    ``changed`` counts tokens that differ from the question's, so 0 means a copy. Questions of fewer
    than ``WINDOW`` tokens are found as exact copies only; null and empty texts match nothing. The benchmark goes through in
    passes of ``at_once`` questions, so its size does not bear on a task's memory.
    """
    asked = benchmark.where("text is not null").select("item_id", "text").distinct()
    passes = max(1, -(-asked.count() // at_once))
    found = None
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow().combine_chunks()
        batches = part.to_batches()
        if batches:
            rows = found_in(docs, batches[0])
            found = rows if found is None else found.unionByName(rows)
    if found is None:
        types = dict(docs.dtypes) | dict(asked.dtypes)
        return docs.sparkSession.createDataFrame([], f"doc_id {types['doc_id']}, item_id {types['item_id']}, share double, changed long")
    return found


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark questions, copied or with new parameters."""
    return leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
