"""Stupid-backoff language-model scores of every document against the whole corpus.

A word scores count(n-gram) / count(its context) for the longest n-gram that the corpus holds
elsewhere, times ``BACKOFF`` for each order given up; the occurrence being scored does not count. The
count tables are partitioned by the hash of the n-gram, and every document group joins its distinct
n-grams with them (see ``totals``), then sums the scores of each document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelspark.llm import textblocks as tb
from panelspark.llm.documents import table
from panelspark.llm.totals import corpus_totals, grouped, with_answers

ORDER = 3
BACKOFF = 0.4


def ngrams(block: tb.Block, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The document of every word, and for n = 1 to ``order`` the hash of the n-gram that ends at it (0: none)."""
    data = tb.LOWER[block.data]
    starts, ends, doc = tb.words(data, block.offsets)
    word = tb.word_hashes(data, starts, ends)
    found = []
    for n in range(1, order + 1):
        hashes = np.zeros(len(word), np.uint64)
        within = doc[n - 1 :] == doc[: len(doc) - n + 1]
        hashes[n - 1 :] = np.where(within, tb.window_hashes(word, n) | np.uint64(1), 0)
        found.append(hashes)
    return doc, found


def ngram_counts(block: tb.Block, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(np.concatenate(ngrams(block, order)[1]), return_counts=True)
    return (keys[1:], counts[1:]) if len(keys) and keys[0] == 0 else (keys, counts)


def scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Columns doc_id, n_words, score (mean natural logarithm a word) and backed_off (share of words below ``order``).

    A document without words has a null score. Rows that repeat a document score alike.
    """
    docs = grouped(docs.select("doc_id", "text"))

    def scored(block: tb.Block, totals: np.ndarray) -> pa.Table:
        doc, found = ngrams(block, order)
        keys = ngram_counts(block, order)[0]
        count = [np.where(hashes > 0, totals.astype(np.int64)[np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)] - 1, 0) if len(keys) else np.zeros(0) for hashes in found]
        value = np.full(len(doc), np.nan)
        for n in range(order, 0, -1):
            context = np.full(len(doc), max(corpus_words - 1, 1)) if n == 1 else np.append(0, count[n - 2][:-1]) if len(doc) else count[0]
            now = np.isnan(value) & ((count[n - 1] > 0) | (n == 1))
            value[now] = np.log(BACKOFF) * (order - n) + np.log(np.maximum(count[n - 1][now], 0.5) / np.maximum(context[now], np.maximum(count[n - 1][now], 1)))
        size = block.rows.num_rows
        words = np.bincount(doc, minlength=size)
        with np.errstate(invalid="ignore"):
            mean = np.bincount(doc, value, size) / words
            lower = np.bincount(doc, count[-1] <= 0, size) / words
        return pa.table({"doc_id": block.rows.column("doc_id"), "n_words": pa.array(words, pa.int64()), "score": pa.array(mean, from_pandas=True), "backed_off": pa.array(lower, from_pandas=True)})

    corpus_words = docs.mapInArrow(count_words, "words long").groupBy().sum().first()[0] or 0
    totals = corpus_totals(docs, lambda block: ngram_counts(block, order))
    return with_answers(docs, [(totals, np.uint32)], scored, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, score double, backed_off double")


def count_words(batches):
    yield pa.RecordBatch.from_pydict({"words": pa.array([sum(len(tb.words(block.data, block.offsets)[0]) for block in tb.blocks(batches))], pa.int64())})


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document under a stupid-backoff trigram model of all documents."""
    return scores(table(spark, tables_dir, "documents"))
