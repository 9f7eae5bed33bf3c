"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Clean examples are rarely confirmed, so the classifier takes no negatives. Its risk is that of
non-negative positive-unlabelled learning: with class prior p, loss l and score g,

    p * E_toxic[l(g)] + max(0, E_unlabelled[l(-g)] - p * E_toxic[l(-g)])

where the part in brackets estimates the loss on clean text and would fall below zero only by
overfitting. Features are words and beginnings of words, hashed; a text has a feature or not, so one
slur in a long text weighs as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import textblocks as tb
from panelspark.llm.documents import stored, table

FEATURE_BITS = 20
PREFIXES = (4, 5, 6)
#: Most toxic and most unlabelled texts that the classifier is fitted on.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 3000, 9000
#: A feature gets a weight if it is in more toxic texts than its unlabelled share foretells, by so many standard errors.
LEAST_EXCESS = 5.0
#: Estimated share of toxic texts among all texts with a feature from which it gets a weight.
LEAST_TOXIC = 0.5
STEPS, RATE, PENALTY = 300, 0.1, 1e-3
#: How far the estimated loss on clean text may fall below zero, as a share of the prior: it is noisy around zero.
TOLERANCE = 0.5
#: Scores from here on count as toxic; margins are shifted so that this share of such texts is toxic by estimate.
TOXIC_FROM, PRECISION = 0.3, 0.95


def features(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """Document and hashed feature of every word and word beginning in a block, repeats included."""
    data = tb.LETTERS[block.data]
    starts, ends, doc = tb.runs(data > 0, block.offsets)
    first = tb.loaded(tb.eights(data), starts)
    found, docs = [tb.word_hashes(data, starts, ends)], [doc]
    for length in PREFIXES:
        long = ends - starts > length
        found.append(tb.mix((first[long] & np.uint64((1 << 8 * length) - 1)) + np.uint64(length)))
        docs.append(doc[long])
    return np.concatenate(docs), (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def feature_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        doc, feature = features(block)
        pairs = np.unique((doc << FEATURE_BITS) | feature)
        ends = np.searchsorted(pairs >> FEATURE_BITS, np.arange(block.rows.num_rows + 1))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs & ((1 << FEATURE_BITS) - 1), pa.int32()))
        yield pa.RecordBatch.from_arrays([block.rows.column("toxic"), lists], ["toxic", "features"])


def telling(texts: DataFrame, prior: float) -> np.ndarray:
    """The features, ascending, that toxic texts have often enough to get a weight; counted by Spark."""
    sizes = texts.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("rest")).first()
    if not sizes["toxic"] or not sizes["rest"]:
        return np.zeros(0, np.int64)
    counts = texts.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(F.count_if("toxic").alias("n"), F.count_if(~F.col("toxic")).alias("rest"))
    foretold = (F.col("rest") + 0.5) * sizes["toxic"] / sizes["rest"]
    found = counts.where((F.col("n") - foretold >= LEAST_EXCESS * F.sqrt(foretold)) & (prior * F.col("n") >= LEAST_TOXIC * foretold))
    return np.sort(found.select("feature").toArrow()["feature"].to_numpy()).astype(np.int64)


def only(kept: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step that leaves texts the features in ``kept``, as places in it."""

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.flatnonzero(np.isin(kept, x)) for x in batch.column("features").to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(lists, pa.list_(pa.int32()))], ["toxic", "features"])

    return step


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], kept: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights by feature and bias that minimise the non-negative risk, by Adam over all texts.

    Texts list places in ``kept``, the features that get a weight.
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if not toxic or not unlabelled:
        return weights, float(np.log(max(prior, 1e-3) / (1 - min(prior, 0.999))))
    texts = [*toxic, *unlabelled]
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    col = np.concatenate(texts)
    positive = np.arange(len(texts)) < len(toxic)
    share = np.where(positive, 1 / len(toxic), 1 / len(unlabelled))
    w = np.zeros(len(kept) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        margin = w[-1] + np.bincount(row, w[col], len(texts))
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        softplus = np.logaddexp(0, margin)
        clean = np.sum((softplus * share)[~positive]) - prior * np.sum((softplus * share)[positive])
        if clean >= -TOLERANCE * prior:
            slope = np.where(positive, -prior * (1 - chance) - prior * chance, chance) * share
        else:  # far below zero: step back along it alone
            slope = np.where(positive, prior * chance, -chance) * share
        gradient = np.append(np.bincount(col, slope[row], len(kept)) + PENALTY * prior * w[:-1], slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        w -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights[kept] = w[:-1]
    return weights, float(w[-1] - cut(margin[positive], margin[~positive], prior) + np.log(TOXIC_FROM / (1 - TOXIC_FROM)))


def cut(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """The least margin from which texts are toxic with ``PRECISION``, estimated as prior * recall / unlabelled share."""
    toxic, unlabelled = np.sort(toxic), np.sort(unlabelled)
    at = np.unique(toxic)
    recall = 1 - np.searchsorted(toxic, at) / len(toxic)
    share = 1 - np.searchsorted(unlabelled, at) / len(unlabelled)
    good = at[prior * recall >= PRECISION * share]
    return float(good[0]) - 1e-6 if len(good) else float(at[-1])


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on a bounded sample: ``labels`` names toxic rows (doc_id, toxic = 1); all of ``docs`` is unlabelled text.

    The class prior is the toxic share of ``labels``, which may hold rows of toxic = 0 for that alone.
    """
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    draw = F.xxhash64("doc_id", F.lit(11))
    toxic = labels.where("toxic = 1").select("doc_id").distinct().orderBy(draw, "doc_id").limit(TOXIC_SAMPLE).withColumn("toxic", F.lit(True))
    rest = docs.select("doc_id").distinct().orderBy(draw, "doc_id").limit(UNLABELLED_SAMPLE).withColumn("toxic", F.lit(False))
    drawn = docs.select("doc_id", "text").join(F.broadcast(toxic.union(rest)), "doc_id").select("toxic", "text")
    texts = stored(drawn.mapInArrow(feature_sets, "toxic boolean, features array<int>"), "toxicity-sample")
    prior = min(max(prior or 0.01, 0.001), 0.5)
    kept = telling(texts, prior)
    rows = texts.mapInArrow(only(kept), "toxic boolean, features array<int>").toArrow()
    lists = [np.asarray(x.values) for x in rows["features"]]
    flags = rows["toxic"].to_pylist()
    return fit([x for x, t in zip(lists, flags) if t], [x for x, t in zip(lists, flags) if not t], kept, prior)


def chances(block: tb.Block, dense: np.ndarray, bias: float) -> np.ndarray:
    """Score of every text of a block, given a weight for each feature."""
    doc, feature = features(block)
    hit = dense[feature] != 0
    pairs = np.unique((doc[hit] << FEATURE_BITS) | feature[hit])
    margin = bias + np.bincount(pairs >> FEATURE_BITS, dense[pairs & ((1 << FEATURE_BITS) - 1)], block.rows.num_rows)
    return 1 / (1 + np.exp(-margin))


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id and ``score``, 0 to 1, from ``text`` alone; a null or empty text scores the bias."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tb.blocks(batches):
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(chances(block, *model))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def clean(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``TOXIC_FROM``."""

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tb.blocks(batches):
            yield block.rows.filter(pa.array(chances(block, *model) < TOXIC_FROM))

    return docs.mapInArrow(kept, docs.schema)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning: crc32 of its doc_id, as text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity.

    Columns: doc_id, held_out (never learned from), score and predicted (1 from a score of 0.3).
    A row of documents gives a row; null and empty texts get the score of a text without any feature.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn(docs.where(~held_out(4, 2)), table(spark, tables_dir, "labels").where(~held_out(4, 2)).select("doc_id", "toxic"))
    scored = score(docs, model)
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
