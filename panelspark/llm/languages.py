"""Language of every word in mixed-language text.

A word's script narrows the candidates to the languages written in it. Each candidate scores the
word by its three-byte sequences, learned from labelled texts. A Viterbi pass then labels the words of
a document so that the summed scores are highest, where every change of language costs ``SWITCH``; runs
of one label are the spans of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import textblocks as tb
from panelspark.llm.documents import table
from panelspark.llm.toxicity import held_out

TABLE_BITS = 15
#: Most texts a language is learned from.
SAMPLE = 1500
#: Cost of a change of language, in units of natural log-likelihood.
SWITCH = 12.0
#: Words labelled in one Viterbi pass; more documents side by side mean fewer steps.
WORDS_AT_ONCE = 1_500_000


def _script_of_lead_byte() -> np.ndarray:
    """Script by first UTF-8 byte, coarse: 0 Latin, then one number for each block of alphabets or signs."""
    script = np.zeros(256, np.uint8)
    for number, (low, high) in enumerate([(0xCD, 0xCF), (0xD0, 0xD3), (0xD4, 0xD5), (0xD6, 0xD7), (0xD8, 0xDC), (0xE0, 0xE0), (0xE1, 0xE1), (0xE3, 0xE3), (0xE4, 0xE9), (0xEA, 0xED), (0xF0, 0xF4)], 1):
        script[low : high + 1] = number
    return script


SCRIPT = _script_of_lead_byte()


class Model(NamedTuple):
    """Language names, log-likelihoods by hashed three-byte sequence, and which scripts each language uses."""

    names: list[str]
    likelihood: np.ndarray
    scripts: np.ndarray


def sequences(data: np.ndarray) -> np.ndarray:
    """Hashed sequence of three letters that starts at every byte; other signs count as word ends."""
    wide = np.zeros(len(data) + 3, np.uint32)
    wide[1 : len(data) + 1] = data
    joined = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16)
    return (joined * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)


def letter_runs(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = tb.LETTERS[block.data]
    return (data, *tb.runs(data > 0, block.offsets))


def words_only(text: Column) -> Column:
    """A text with a space for every sign beyond ASCII that is no letter, and for accents that stand on none."""
    return F.regexp_replace(text, r"[^\p{L}\p{M}\x00-\x7F]|(?<![\p{L}\p{M}])\p{M}+", " ")


def learn(texts: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` texts of each language, from ``doc_id``, ``text`` and ``lang``.

    The number of languages bounds what the driver holds: one table of counts for each.
    """
    names = sorted(r[0] for r in texts.select("lang").distinct().collect())
    draw = F.xxhash64("doc_id", F.lit(5))
    picked = [texts.where(F.col("lang") == name).select("doc_id", "lang").orderBy(draw, "doc_id").limit(sample) for name in names]
    if not picked:
        return Model([], np.zeros((1 << TABLE_BITS, 0), np.float32), np.zeros((16, 0), bool))
    drawn = picked[0]
    for more in picked[1:]:
        drawn = drawn.union(more)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((len(names), (1 << TABLE_BITS) + 16), np.int64)
        for block in tb.blocks(batches):
            data, starts, ends, doc = letter_runs(block)
            lang = np.array([names.index(x) for x in block.rows.column("lang").to_pylist()])
            of_byte = np.repeat(lang, np.diff(block.offsets))
            inside = data > 0
            np.add.at(held, (of_byte[inside], sequences(data)[inside]), 1)
            if len(starts):
                np.add.at(held, (lang[doc], (1 << TABLE_BITS) + np.maximum.reduceat(SCRIPT[data], starts).astype(np.int64)), 1)
        used = np.argwhere(held)
        yield pa.RecordBatch.from_arrays([pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(held[used[:, 0], used[:, 1]])], ["lang", "cell", "n"])

    rows = texts.join(F.broadcast(drawn.distinct()), ["doc_id", "lang"]).select(words_only(F.col("text")).alias("text"), "lang").mapInArrow(count, "lang long, cell long, n long")
    rows = rows.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(names), (1 << TABLE_BITS) + 16))
    counts[rows["lang"].to_numpy(), rows["cell"].to_numpy()] = rows["n"].to_numpy()
    of_sequence, of_script = counts[:, : 1 << TABLE_BITS] + 0.1, counts[:, 1 << TABLE_BITS :]
    used = of_script >= 0.001 * np.maximum(of_script.sum(1, keepdims=True), 1)
    return Model(names, np.log(of_sequence / of_sequence.sum(1, keepdims=True)).T.astype(np.float32).copy(), (used | ~used.any(0)).T.copy())


def word_scores(block: tb.Block, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every word, and its score in every language."""
    data, starts, ends, doc = letter_runs(block)
    if not len(starts):
        return starts, ends, doc, np.zeros((0, len(model.names)), np.float32)
    cells = sequences(data)
    by_word = np.empty((len(starts), len(model.names)), np.float32)
    inside = data > 0
    first = np.cumsum(inside)[starts] - 1
    cells = cells[inside]
    for k in range(len(model.names)):
        by_word[:, k] = np.add.reduceat(model.likelihood[:, k][cells], first)
    script = np.maximum.reduceat(SCRIPT[data], starts)
    return starts, ends, doc, np.where(model.scripts[script], by_word, by_word.min(1, keepdims=True) - 50)


def viterbi(score: np.ndarray, ends: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Best label of every word; ``ends`` cuts the words into documents, which are walked side by side."""
    length = np.diff(ends)
    order = np.argsort(-length, kind="stable")
    start, length = ends[:-1][order], length[order]
    live = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), "right")
    came = np.empty(score.shape, np.int8)
    own = np.arange(score.shape[1], dtype=np.int8)
    total = np.zeros((len(start), score.shape[1]), np.float32)
    last = np.zeros(len(start), np.int64)
    for step, n in enumerate(live):
        at, now = start[:n] + step, total[:n]
        best = now.argmax(1)
        high = now[np.arange(n), best][:, None] - switch
        came[at] = np.where(now >= high, own, best[:, None])
        total[:n] = np.maximum(now, high) - high + score[at]
    last = total.argmax(1)
    label = np.empty(len(score), np.int8)
    for step in range(len(live) - 1, -1, -1):
        n = live[step]
        at = start[:n] + step
        label[at] = last[:n]
        last[:n] = came[at, last[:n]]
    return label


def labelled(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[tuple[list[tb.Block], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks with the start, end, document (numbered through the blocks) and label of their words."""
    held, words = [], 0

    def finish():
        shift = np.cumsum([0, *(block.rows.num_rows for block, *_ in held)])
        doc = np.concatenate([d + s for (_, _, _, d, _), s in zip(held, shift)])
        label = viterbi(np.concatenate([x[4] for x in held]), np.searchsorted(doc, np.arange(shift[-1] + 1)))
        return [x[0] for x in held], np.concatenate([x[1] for x in held]), np.concatenate([x[2] for x in held]), doc, label

    for block in tb.blocks(batches):
        held.append((block, *word_scores(block, model)))
        words += len(held[-1][1])
        if words >= WORDS_AT_ONCE:
            yield finish()
            held, words = [], 0
    if held:
        yield finish()


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score and n_spans for every row of ``docs`` (doc_id, text).

    ``lang_pred`` is the language of most letters and ``score`` its share of them. A text without
    letters is ``und`` with score 0; so is every text if nothing was learned.
    """
    names = [*model.names, "und"]

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not model.names:
            for batch in batches:
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(["und"] * n), pa.array([0.0] * n), pa.array([0] * n, pa.int32())], ["doc_id", "lang_pred", "score", "n_spans"])
            return
        for blocks, starts, ends, doc, found in labelled(batches, model):
            size = sum(block.rows.num_rows for block in blocks)
            letters = np.bincount(doc * len(model.names) + found, ends - starts, size * len(model.names)).reshape(size, -1)
            total, best = letters.sum(1), letters.argmax(1)
            change = np.ones(len(doc), bool)
            change[1:] = (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([block.rows.column("doc_id") for block in blocks]),
                pa.array(np.array(names, object)[np.where(total > 0, best, len(names) - 1)], pa.string()),
                pa.array(letters.max(1) / np.maximum(total, 1)), pa.array(np.bincount(doc[change], minlength=size), pa.int32()),
            ], ["doc_id", "lang_pred", "score", "n_spans"])

    return docs.select("doc_id", words_only(F.col("text")).alias("text")).mapInArrow(label, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double, n_spans int")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document: doc_id, held_out (never learned from), lang_pred, score, n_spans."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = learn(docs.where("lang is not null and text is not null").where(~held_out(3, 1)))
    return predict(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "n_spans")
