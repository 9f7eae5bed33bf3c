"""Boosted regression trees with L1/L2 penalties, grown for many models at once.

Every round adds one tree to each model, fitted to the residuals of its training rows. A node is worth

    score = max(|R| - alpha, 0)**2 / (n + lambda)

with R the sum of the residuals of its n training rows, and is split where the scores of its two sides exceed
its own by most, so the penalties take part in the choice of splits. A leaf adds

    value = eta * sign(R) * max(|R| - alpha, 0) / (n + lambda)

Each split learns on which side rows without a value do better. Sums over rows are taken of present values only;
what is missing follows from the node's total.

All models (the folds of a cross-validation, the years of a backtest) grow together: a level of their trees is
one job, whose sums are numbered by node (of any model) and bin. Rows stay where they are as packed blocks; a task
adds up all its rows before it passes anything on. The sums of each chunk of features meet in one task that finds
its best splits; only those reach the session's own process. Of the two sides of a split, only the one with fewer
rows is added up; the other side's sums are what is left of those of the node above. Few rows (``FEW``) are copied to a task for each chunk
of features instead, which saves the exchange of sums at every level and changes no result.
Residuals are summed as whole numbers, so trees depend neither on the order nor on the partitioning of rows.
A model that finds no further split and no leaf to correct is complete, whatever rounds are left.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sums that one task may hold for a job; more nodes than that allows are split in several jobs.
ROOM = 1 << 24
# Cells up to which every task can read all rows.
FEW = 1 << 26
# Smallest improvement that counts as one.
MIN_GAIN = 1e-6


@dataclass(frozen=True)
class BoostParams:
    """Squared-error boosting: rounds, tree depth, learning rate, L1 and L2 leaf penalties, bins per feature."""

    rounds: int = 100
    depth: int = 6
    eta: float = 0.3
    alpha: float = 0.1
    lam: float = 2.0
    bins: int = 256
    seed: int = 42


def leaf_value(resid_sum: float, n: int, p: BoostParams) -> float:
    """Penalised leaf value from the residual sum and row count of a leaf."""
    shrunk = max(abs(resid_sum) - p.alpha, 0.0)
    return p.eta * (shrunk if resid_sum > 0 else 0.0 - shrunk) / (n + p.lam)


@dataclass
class Trees:
    """One tree for each model, as arrays (model, node); node i leads to 2i + 1 (left) and 2i + 2.

    ``feature`` is -1 in a leaf. A row goes left if its bin is below ``upto``, or, without a value, if
    ``missing_left``. ``value`` is what a leaf adds, and in other nodes the mean of it over the ``rows`` that
    pass through.
    """

    feature: np.ndarray
    upto: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    @classmethod
    def empty(cls, models: int, depth: int) -> "Trees":
        shape = (models, 2 ** (depth + 1) - 1)
        return cls(np.full(shape, -1, np.int32), np.zeros(shape, np.int32), np.zeros(shape, bool), np.zeros(shape), np.zeros(shape, np.int64))

    def leaves(self, block: "Block", offsets: np.ndarray) -> np.ndarray:
        """The node (row, model) in which each row of ``block`` ends up in each model's tree."""
        found = np.zeros((len(self.feature), len(block.label)), np.int16)
        number = np.arange(self.feature.shape[1], dtype=np.int16)
        for m, node in enumerate(found):
            inner = self.feature[m] >= 0
            # Every row follows those without a value; then the values that lead to the other side correct that.
            follows = np.where(inner, 2 * number + 2 - self.missing_left[m], number)
            for first in 2 ** np.arange(int(np.log2(len(number) + 1))) - 1:
                splits = np.flatnonzero(inner[first : 2 * first + 1]) + first
                if not len(splits):
                    break
                before = node.copy()
                node[:] = follows[before]
                for i in splits.tolist():
                    start, end = offsets[self.feature[m, i]], offsets[self.feature[m, i] + 1]
                    cut = start + self.upto[m, i]
                    rows = block.rows_in(*((cut, end) if self.missing_left[m, i] else (start, cut)))
                    node[rows[before[rows] == i]] = 2 * i + 1 + self.missing_left[m, i]
        return found.T

    def added(self, block: "Block", offsets: np.ndarray) -> np.ndarray:
        return self.value[np.arange(len(self.feature)), self.leaves(block, offsets)]


@dataclass
class Block:
    """Some rows: label, which models learn from and which are tested on a row, estimates, and the present values.

    ``row`` lists the rows of the values in each bin, one bin of all features after the other; bin i has those from
    ``starts[i]`` on. A copied block adds up one ``chunk`` of features only.
    """

    label: np.ndarray
    trains: np.ndarray
    tests: np.ndarray
    estimate: np.ndarray
    row: np.ndarray
    starts: np.ndarray
    chunk: int | None = None

    def rows_in(self, first: int, end: int) -> np.ndarray:
        """The rows with a value in the bins from ``first`` to before ``end``."""
        return self.row[self.starts[first] : self.starts[end]]

    def after(self, trees: Trees, offsets: np.ndarray) -> "Block":
        return replace(self, estimate=self.estimate + trees.added(self, offsets))

    def squares(self) -> np.ndarray:
        """Rows and squared error (2) of the training and the test side (1) of each model (3)."""
        rest = (self.label[:, None] - self.estimate) ** 2
        return np.array([[side.sum(0), (rest * side).sum(0)] for side in (self.trains, self.tests)])


@dataclass
class Sums:
    """Rows and summed residuals of every node, and of every node's bins in one chunk of features.

    ``place`` has the rising numbers of the bins that hold rows: node times the chunk's bins, plus the bin.
    ``squares`` is what ``Block.squares`` gives for all rows, in the first chunk and if the job asks for it.
    """

    node_rows: np.ndarray
    node_values: np.ndarray
    place: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    squares: np.ndarray


@dataclass
class Level:
    """What a job needs to know: the growing trees, and the nodes to split.

    ``nodes`` (model, node) numbers the nodes to add up in order, -1 for all others; ``offsets`` is where each
    feature's bins begin among all bins, ``bounds`` where those of each chunk do, ``unit`` the whole number that stands
    for a residual of 1 in each model. With ``errors``, the rows' squared errors are added up as well.

    Below the roots, ``nodes`` has one side of each pair to split, and ``above`` a row for each: the number of the node
    above the pair among all of its level, and whether the side is the right one. Then nodes 2i and 2i + 1 to split are
    the sides of pair i. ``first`` is the number of the job's first node among all to split in this level.
    """

    growing: Trees
    nodes: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    unit: np.ndarray
    errors: bool
    params: BoostParams
    above: np.ndarray | None = None
    first: int = 0

    @property
    def owners(self) -> np.ndarray:
        """The model of each node to split."""
        return np.repeat(np.nonzero(self.nodes >= 0)[0], 1 if self.above is None else 2)

    def sums(self, blocks: Iterable[Block]) -> Iterator[tuple[int, Sums]]:
        """For each chunk of features the sums over all rows of ``blocks``."""
        model, bounds = np.arange(len(self.nodes)), self.bounds
        count = (self.nodes >= 0).sum(1)
        first = np.cumsum(count) - count
        node_rows, node_values = np.zeros(count.sum(), np.int64), np.zeros(count.sum())
        found: dict[tuple[int, int], list[np.ndarray]] = {}
        chunks: set[int] = set()
        squares = np.zeros((2, 2, len(self.nodes)))
        for block in blocks:
            rest = np.rint((block.label[:, None] - block.estimate) * self.unit)
            place = np.where(block.trains, self.nodes[model, self.growing.leaves(block, self.offsets)], -1)
            here = range(len(bounds) - 1) if block.chunk is None else [block.chunk]
            chunks.update(here)
            if self.errors and not block.chunk:
                squares += block.squares()
            sides, some = [], (place >= 0).any(1)
            for m in np.flatnonzero((place >= 0).any(0)).tolist():
                inside, values = place[:, m] >= 0, rest[:, m].copy()
                node = np.where(inside, place[:, m] - first[m], 0)
                own = slice(first[m], first[m] + count[m])
                node_rows[own] += np.bincount(node[inside], minlength=count[m])
                node_values[own] += np.bincount(node[inside], values[inside], count[m])
                sides.append((m, inside, node, values))
            for chunk in here:
                a, b = int(bounds[chunk]), int(bounds[chunk + 1])
                width, row = b - a, block.rows_in(a, b).astype(np.int64)
                ends = block.starts[a : b + 1] - block.starts[a]
                cell = np.repeat(np.arange(width), np.diff(ends))
                if 2 * np.count_nonzero(some) <= len(some):
                    held = np.flatnonzero(some[row])
                    row, cell = row[held], cell[held]
                for m, inside, node, values in sides:
                    if (chunk, m) not in found:
                        found[chunk, m] = [np.zeros(count[m] * width, np.int64), np.zeros(count[m] * width)]
                    total = found[chunk, m]
                    if count[m] == 1 and 2 * np.count_nonzero(inside) > len(inside):
                        # Most rows are in one node: its bins follow each other, so running sums give theirs.
                        for i, x in enumerate((inside, np.where(inside, values, 0))):
                            total[i] += np.diff(np.append(0, np.cumsum(x.astype(np.int64)[row]))[ends])
                        continue
                    held = np.flatnonzero(inside[row])
                    rows = row[held]
                    at = node[rows] * width + cell[held]
                    if 2 * len(at) > len(total[0]):
                        total[0] += np.bincount(at, minlength=len(total[0]))
                        total[1] += np.bincount(at, values[rows], len(total[0]))
                    else:
                        np.add.at(total[0], at, 1)
                        np.add.at(total[1], at, values[rows])
        for chunk in sorted(chunks):
            width, parts = int(bounds[chunk + 1] - bounds[chunk]), []
            for m in model.tolist():
                if (chunk, m) in found:
                    rows, values = found.pop((chunk, m))
                    held = np.flatnonzero(rows)
                    parts.append((held + first[m] * width, rows[held].astype(np.int32), values[held]))
            parts = parts or [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0))]
            yield chunk, Sums(node_rows, node_values, *(np.concatenate(x) for x in zip(*parts)), squares if chunk == 0 else 0 * squares)

    def added_up(self, parts: Iterable[tuple[int, Sums]]) -> Iterator[tuple[int, Sums]]:
        """The sums of each chunk over all of its ``parts``."""
        bounds, nodes = self.bounds, int(self.nodes.max()) + 1
        found: dict[int, tuple[np.ndarray, ...]] = {}
        for chunk, part in parts:
            if chunk not in found:
                length = nodes * int(bounds[chunk + 1] - bounds[chunk])
                found[chunk] = np.zeros(nodes, np.int64), np.zeros(nodes), np.zeros(length, np.int64), np.zeros(length), 0 * part.squares
            node_rows, node_values, rows, values, squares = found[chunk]
            node_rows += part.node_rows
            node_values += part.node_values
            rows[part.place] += part.rows
            values[part.place] += part.values
            squares += part.squares
        for chunk, (node_rows, node_values, rows, values, squares) in found.items():
            held = np.flatnonzero(rows)
            yield chunk, Sums(node_rows, node_values, held, rows[held], values[held], squares)

    def both_sides(self, chunk: int, sums: Sums, before: list[tuple[int, Sums]]) -> Sums:
        """The sums of all nodes to split, from those of one side of each pair and the sums of the level ``before``."""
        width = int(self.bounds[chunk + 1] - self.bounds[chunk])
        node_rows, node_values = np.zeros((len(self.above), 2), np.int64), np.zeros((len(self.above), 2))
        own, parts = np.searchsorted(sums.place, np.arange(len(self.above) + 1) * width), []
        for first, older in before:
            starts = np.searchsorted(older.place, np.arange(len(older.node_rows) + 1) * width)
            for i in np.flatnonzero((self.above[:, 0] >= first) & (self.above[:, 0] < first + len(older.node_rows))).tolist():
                number, right = int(self.above[i, 0]) - first, int(self.above[i, 1])
                side, whole = slice(*own[i : i + 2]), slice(*starts[number : number + 2])
                node_rows[i, right], node_values[i, right] = sums.node_rows[i], sums.node_values[i]
                node_rows[i, 1 - right] = older.node_rows[number] - sums.node_rows[i]
                node_values[i, 1 - right] = older.node_values[number] - sums.node_values[i]
                rows, values = np.zeros(width, np.int64), np.zeros(width)
                at, cell = older.place[whole] - number * width, sums.place[side] - i * width
                rows[at], values[at] = older.rows[whole], older.values[whole]
                rows[cell] -= sums.rows[side]
                values[cell] -= sums.values[side]
                held = at[rows[at] > 0]
                found = [(cell, sums.rows[side], sums.values[side]), (held, rows[held], values[held])]
                parts += [(2 * i + k, place + (2 * i + k) * width, n, v) for k, (place, n, v) in enumerate(found[::-1] if right else found)]
        place, rows, values = (np.concatenate(x) for x in list(zip(*sorted(parts, key=lambda part: part[0])))[1:])
        return Sums(node_rows.ravel(), node_values.ravel(), place, rows.astype(np.int32), values, sums.squares)

    def splits(self, parts: Iterable[tuple[int, Block | Sums | tuple]]) -> Iterator[tuple[int, tuple[int, Sums, list[tuple]]]]:
        """For each chunk the first node's number, the sums of all nodes to split, and the best splits.

        ``parts`` has, by chunk, copied blocks or sums of one side of each pair, and what this gave for the level before.
        """
        before: dict[int, list[tuple[int, Sums]]] = {}

        def rest(kind: type) -> Iterator:
            for chunk, part in parts:
                if isinstance(part, tuple):
                    before.setdefault(chunk, []).append(part[:2])
                else:
                    yield part if kind is Block else (chunk, part)

        parts = iter(parts)
        head = next(parts, None)
        if head is None:
            return
        parts = chain([head], parts)
        found = list(self.sums(rest(Block)) if isinstance(head[1], Block) else self.added_up(rest(Sums)))
        for chunk, sums in found:
            if self.above is not None:
                sums = self.both_sides(chunk, sums, before[chunk])
            yield chunk, (self.first, sums, self.best(chunk, sums))

    def split(self, blocks: RDD, copied: bool, before: list[RDD]) -> RDD:
        """What ``splits`` gives for all rows of ``blocks``; ``before`` has that of the level before."""
        parts = blocks if copied else blocks.values().mapPartitions(self.sums).partitionBy(len(self.bounds) - 1, int)
        # All are dealt out by chunk, so their union keeps each chunk in its task.
        return reduce(RDD.union, before, parts).mapPartitions(self.splits, preservesPartitioning=True)

    def best(self, chunk: int, sums: Sums) -> list[tuple]:
        """The best split of each node among the features of one chunk, with the sums of the node and of its left side."""
        found = {n: (n, 0.0, -1, 0, False, r, v, 0.0, 0.0) for n, (r, v) in enumerate(zip(sums.node_rows.tolist(), sums.node_values.tolist())) if r}
        # One model after the other, as the working arrays of one fit the processor's cache.
        last = np.cumsum(np.bincount(self.owners, minlength=len(self.nodes))) * (self.bounds[chunk + 1] - self.bounds[chunk])
        for a, b in zip(*(np.searchsorted(sums.place, x) for x in (np.append(0, last[:-1]), last))):
            if a < b:
                self._best(chunk, replace(sums, place=sums.place[a:b], rows=sums.rows[a:b], values=sums.values[a:b]), found)
        return list(found.values())

    def _best(self, chunk: int, sums: Sums, found: dict[int, tuple]) -> None:
        start, end = self.bounds[chunk : chunk + 2]
        node, cell = np.divmod(sums.place, end - start)
        cell += start
        feature = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))[cell]
        ends = np.append(np.flatnonzero((np.diff(node) != 0) | (np.diff(feature) != 0)), len(node) - 1)
        lengths = np.diff(ends, prepend=-1)
        unit = self.unit[self.owners]

        def within(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            # Whole numbers: what runs over in the sum of all features cancels out in the differences.
            upto = np.cumsum(x.astype(np.int64))
            before = np.append(0, upto[ends[:-1]])
            return upto - np.repeat(before, lengths), upto[ends] - before

        (left_rows, present_rows), (left, present) = within(sums.rows), within(sums.values)
        # A split lies before the next bin that holds a row, or behind all bins.
        upto = np.append(cell[1:], 0) - self.offsets[feature]
        upto[ends] = np.diff(self.offsets)[feature[ends]]

        def score(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return np.maximum(np.abs(values) - self.params.alpha, 0) ** 2 / (rows + self.params.lam)

        owner = node[ends]
        own = score(sums.node_values / unit, sums.node_rows)[node]
        total_rows, total, left = sums.node_rows[node], (sums.node_values / unit)[node], left / unit[node]
        lost = np.repeat(sums.node_rows[owner] - present_rows, lengths), np.repeat((sums.node_values[owner] - present) / unit[owner], lengths)
        gains = []
        for l_rows, l in ((left_rows, left), (left_rows + lost[0], left + lost[1])):
            gains.append(np.where(l_rows < total_rows, score(l, l_rows) + score(total - l, total_rows - l_rows) - own, 0.0))
        gain = np.maximum(*gains)
        firsts = np.flatnonzero(np.diff(node, prepend=-1))
        most = np.repeat(np.maximum.reduceat(gain, firsts), np.diff(firsts, append=len(node)))
        hits = np.flatnonzero(gain == most)
        for i in hits[np.diff(node[hits], prepend=-1) != 0].tolist():
            n, missing_left = int(node[i]), bool(gains[1][i] > gains[0][i])
            l_rows, l = (left_rows[i] + lost[0][i], left[i] + lost[1][i]) if missing_left else (left_rows[i], left[i])
            found[n] = (n, float(gain[i]), int(feature[i]), int(upto[i]), missing_left, *found[n][5:7], int(l_rows), float(l * unit[n]))


def chunk_bounds(offsets: np.ndarray, present: np.ndarray, chunks: int) -> np.ndarray:
    """Where each chunk of features begins among all bins, and their number: chunks with about as many ``present`` values and bins."""
    work = np.cumsum(present / max(present.sum(), 1) + np.diff(offsets) / max(offsets[-1], 1))
    cuts = np.searchsorted(work, work[-1] * np.arange(1, chunks) / chunks) + 1
    return np.concatenate([[0], offsets[cuts], offsets[-1:]])


def edges(rows: DataFrame, features: int, bins: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each feature, the rising values at which a new bin begins: quantiles of its present values, or all if few.

    Also returns how many values of each feature are present.
    """
    steps = F.lit([i / (bins - 1) for i in range(bins)])
    cells = rows.select(F.posexplode("features").alias("feature", "value")).where("value is not null")
    found = cells.groupBy("feature").agg(F.percentile_approx("value", steps, 20 * bins).alias("at"), F.count("*").alias("n")).collect()
    at, present = {r["feature"]: np.unique(r["at"]) for r in found}, {r["feature"]: r["n"] for r in found}
    return [at.get(i, np.zeros(0)) for i in range(features)], np.array([present.get(i, 0) for i in range(features)])


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin of every cell of ``values`` (NaN: -1); a value below the first edge is in the first bin."""
    out = np.full(values.shape, -1, np.int16)
    for i, at in enumerate(edges):
        present = ~np.isnan(values[:, i])
        out[present, i] = np.maximum(np.searchsorted(at, values[present, i], "right") - 1, 0)
    return out


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long arrays as one matrix, nulls as NaN."""
    return column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(column), width)


def bin_offsets(edges: list[np.ndarray]) -> np.ndarray:
    """Where each feature's bins begin among all bins, and their number."""
    return np.concatenate([[0], np.cumsum([len(x) for x in edges])]).astype(np.int64)


NAMES = ["label", "trains", "tests", "row", "starts"]


def packed(rows: DataFrame, edges: list[np.ndarray], base: np.ndarray) -> RDD:
    """The rows as blocks, one for each Arrow batch."""
    offsets = bin_offsets(edges)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = binned(matrix(batch.column("features"), len(edges)), edges)
            sides = [matrix(batch.column(name), len(base)).astype(bool) for name in ("trains", "tests")]
            row, feature = np.nonzero(bins >= 0)
            cell = offsets[feature] + bins[row, feature]
            starts = np.searchsorted(np.sort(cell), np.arange(offsets[-1] + 1))
            short = np.uint16 if batch.num_rows <= 1 << 16 else np.uint32
            arrays = [batch.column("label").to_numpy(), *sides, row[np.argsort(cell, kind="stable")].astype(short), starts.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)], ["n", *NAMES])

    def unpack(row) -> Block:
        sides = [np.frombuffer(row[name], bool).reshape(row["n"], -1) for name in ("trains", "tests")]
        short = np.uint16 if row["n"] <= 1 << 16 else np.uint32
        return Block(np.frombuffer(row["label"]), *sides, np.tile(base, (row["n"], 1)), np.frombuffer(row["row"], short), np.frombuffer(row["starts"], np.int32))

    blocks = rows.select("features", "label", "trains", "tests").mapInArrow(pack, ", ".join(["n long", *(f"{name} binary" for name in NAMES)]))
    return blocks.rdd.map(unpack)


@dataclass
class Grown:
    """Result of growing: ``base`` estimate of each model, one ``Trees`` for each round that changed any model, and
    ``errors``: (model, round, is_train, rows, sum of squared errors after the round)."""

    base: np.ndarray
    rounds: list[Trees]
    errors: list[tuple[int, int, bool, int, float]]


def errors_of(squares: np.ndarray, number: int) -> list[tuple[int, int, bool, int, float]]:
    """Rows and squared error of each model's training and test side after round ``number``."""
    return [(m, number, side == 0, int(squares[side, 0, m]), float(squares[side, 1, m])) for side, m in np.ndindex(2, squares.shape[2]) if squares[side, 0, m]]


def grow(
    rows: DataFrame, features: int, params: BoostParams = BoostParams(), with_errors: bool = True, shapes: list[tuple[int, float]] | None = None,
    bins_from: DataFrame | None = None,
) -> tuple[Grown, list[np.ndarray]]:
    """Grow all models on ``rows``; returns them and the bins' edges.

    ``rows`` has ``features`` (array of doubles, null where missing), ``label``, and the arrays of booleans
    ``trains`` and ``tests`` with one entry for each model. Models without training rows estimate 0.
    ``shapes`` gives each model a depth and learning rate of its own. Bins are drawn from the features of
    ``bins_from``, if given.
    """
    learned = rows.select("label", F.posexplode("trains").alias("model", "trains"))
    sides = learned.groupBy("model").agg(F.count_if("trains").alias("n"), F.max(F.when(F.col("trains"), F.abs("label"))).alias("most")).orderBy("model").collect()
    if not sides:
        return Grown(np.zeros(0), [], []), [np.zeros(0)] * features
    # Whole numbers below 2**52 are exact in doubles, and so are their sums.
    unit = np.array([2.0 ** (50 - math.ceil(math.log2(r["n"] + 1)) - math.ceil(math.log2(2 * r["most"]))) if r["most"] else 1.0 for r in sides])
    whole = F.rint(F.col("label") * F.element_at(F.lit(unit.tolist()), F.col("model") + 1))
    sums = {r["model"]: r["sum"] for r in learned.where("trains").groupBy("model").agg(F.sum(whole).alias("sum")).collect()}
    base = np.array([sums.get(m, 0.0) / unit[m] / max(r["n"], 1) for m, r in enumerate(sides)])
    at, present = edges(rows if bins_from is None else bins_from, features, params.bins)
    offsets = bin_offsets(at)
    models, cores = len(base), rows.sparkSession.sparkContext.defaultParallelism
    copied = features * rows.count() <= FEW
    chunks = max(1, min(features, cores))
    bounds = chunk_bounds(offsets, present, chunks)
    blocks = packed(rows, at, base)
    if copied:
        blocks = blocks.flatMap(lambda block: [(i, replace(block, chunk=i)) for i in range(chunks)]).partitionBy(chunks, int)
    else:
        # Each task passes on sums as large as the trees ask for, however few its rows.
        blocks = blocks.coalesce(cores).keyBy(lambda _: 0)
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    # Pairs stay together.
    room = 2 * max(1, ROOM * (chunks if copied else 1) // max(int(offsets[-1]), 1))
    shapes = shapes or [(params.depth, params.eta)] * models
    deepest = max(depth for depth, _ in shapes)
    rounds: list[Trees] = []
    older: RDD | None = None
    errors: list[tuple[int, int, bool, int, float]] = []
    open_models = np.array([r["n"] > 0 for r in sides])
    for number in range(1, params.rounds + 1):
        if open_models.any():
            trees = Trees.empty(models, deepest)
            sums: dict[tuple[int, int], tuple[float, float]] = {}
            active = [(m, 0) for m in np.flatnonzero(open_models).tolist()]
            before: list[RDD] = []
            numbers: dict[tuple[int, int], int] = {}
            for depth in range(deepest):
                following, kept = [], []
                for first in range(0, len(active), room):
                    group = active[first : first + room]
                    summed, above = group, None
                    if depth:
                        summed = [min(pair, key=lambda at: sums[at][0]) for pair in zip(group[::2], group[1::2])]
                        above = np.array([(numbers[m, (node - 1) // 2], node % 2 == 0) for m, node in summed], np.int64)
                    nodes = np.full(trees.feature.shape, -1, np.int64)
                    nodes[tuple(zip(*summed))] = np.arange(len(summed))
                    level = Level(trees, nodes, offsets, bounds, unit, with_errors and depth + first == 0 and number > 1, params, above, first)
                    best: dict[int, tuple] = {}
                    splits = level.split(blocks, copied, before)
                    if depth + 1 < deepest:
                        kept.append(splits.persist(StorageLevel.MEMORY_AND_DISK))
                    found = splits.map(lambda x: (x[1][2], x[1][1].squares)).collect()
                    for split in (split for splits, _ in found for split in splits):
                        if split[0] not in best or (-split[1], split[2]) < (-best[split[0]][1], best[split[0]][2]):
                            best[split[0]] = split
                    if level.errors:
                        errors += errors_of(sum(squares for _, squares in found), number - 1)
                    for place, gain, feature, upto, missing_left, n, total, left_n, left in best.values():
                        m, node = group[place]
                        sums[m, node] = (n, total / unit[m])
                        if gain > MIN_GAIN:
                            trees.feature[m, node], trees.upto[m, node], trees.missing_left[m, node] = feature, upto, missing_left
                            sums[m, 2 * node + 1], sums[m, 2 * node + 2] = (left_n, left / unit[m]), (n - left_n, (total - left) / unit[m])
                            if depth + 1 < shapes[m][0]:
                                following += [(m, 2 * node + 1), (m, 2 * node + 2)]
                for rdd in before:
                    rdd.unpersist()
                before, numbers = kept, {at: i for i, at in enumerate(active)}
                active = sorted(following)
                if not active:
                    break
            for rdd in before:
                rdd.unpersist()
            for (m, node), (n, total) in sorted(sums.items(), reverse=True):
                trees.rows[m, node] = n
                if trees.feature[m, node] < 0:
                    trees.value[m, node] = leaf_value(total, int(n), replace(params, eta=shapes[m][1]))
                else:
                    both = [2 * node + 1, 2 * node + 2]
                    trees.value[m, node] = trees.value[m, both] @ trees.rows[m, both] / n
            open_models &= (trees.feature[:, 0] >= 0) | (trees.value[:, 0] != 0)
            rounds.append(trees)
            if older is not None:
                older.unpersist()
            # The next job to read the rows brings their estimates up to date; until then those before are kept.
            older, blocks = blocks, blocks.mapValues(lambda block, trees=trees: block.after(trees, offsets)).persist(StorageLevel.MEMORY_AND_DISK)
            if with_errors and (number == params.rounds or not open_models.any()):
                errors += errors_of(blocks.values().filter(lambda block: not block.chunk).map(Block.squares).reduce(np.add), number)
        else:  # nothing changes any more
            errors += [(m, number, train, n, e) for m, last, train, n, e in errors if last == len(rounds)]
    for kept in (older, blocks):
        if kept is not None:
            kept.unpersist()
    return Grown(base, rounds, errors), at


@dataclass
class Model:
    """A fitted model as arrays (round, node), see ``Trees``; rows below ``threshold`` go left."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, grown: Grown, edges: list[np.ndarray], model: int) -> "Model":
        trees = [t for t in grown.rounds if t.rows[model, 0]]
        shape = (len(trees), grown.rounds[0].feature.shape[1] if grown.rounds else 1)
        feature, upto, missing_left, value, rows = (
            np.array([getattr(t, name)[model] for t in trees]).reshape(shape) for name in ("feature", "upto", "missing_left", "value", "rows"))
        threshold = np.full(shape, np.inf)
        for place in zip(*np.nonzero(feature >= 0)):
            at = edges[int(feature[place])]
            threshold[place] = at[int(upto[place])] if upto[place] < len(at) else np.inf
        return cls(float(grown.base[model]), feature.astype(np.int32), threshold, missing_left.astype(bool), value.astype(float), rows.astype(np.int64))

    def steps(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Every level of all trees at once: nodes (row, round) before and after, and the feature that decided (-1: none)."""
        if not len(self.feature):
            return
        tree, row = np.arange(len(self.feature)), np.arange(len(values))[:, None]
        node = np.zeros((len(values), len(self.feature)), np.int64)
        while True:
            feature = self.feature[tree, node]
            inner = feature >= 0
            if not inner.any():
                return
            value = values[row, np.maximum(feature, 0)]
            left = np.where(np.isnan(value), self.missing_left[tree, node], value < self.threshold[tree, node])
            after = np.where(inner, 2 * node + 2 - left, node)
            yield node, after, feature
            node = after

    def estimate(self, values: np.ndarray) -> np.ndarray:
        """Estimates for a matrix of feature values, NaN where missing."""
        out = np.full(len(values), self.base + (self.value[:, 0].sum() if len(self.value) else 0.0))
        tree = np.arange(len(self.feature))
        for before, after, _ in self.steps(values):
            out += (self.value[tree, after] - self.value[tree, before]).sum(1)
        return out

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """What each feature adds to each row's estimate: the steps that its splits make along the row's paths."""
        out = np.zeros(values.shape)
        tree, row = np.arange(len(self.feature)), np.arange(len(values))[:, None]
        for before, after, feature in self.steps(values):
            moved = np.where(feature >= 0, self.value[tree, after] - self.value[tree, before], 0.0)
            np.add.at(out, (np.broadcast_to(row, feature.shape), np.maximum(feature, 0)), moved)
        return out

    def nodes(self, spark: SparkSession, names: list[str]) -> DataFrame:
        """The trees as a table with a row for each node that holds training rows."""
        rows = [
            (int(t) + 1, int(i), names[self.feature[t, i]] if self.feature[t, i] >= 0 else None, float(self.threshold[t, i]) if self.feature[t, i] >= 0 else None,
             bool(self.missing_left[t, i]), float(self.value[t, i]), int(self.rows[t, i]))
            for t, i in zip(*np.nonzero(self.rows))
        ]
        return spark.createDataFrame(rows, "round int, node int, feature string, threshold double, missing_left boolean, value double, rows bigint")

    @classmethod
    def load(cls, nodes: DataFrame, names: list[str], base: float) -> "Model":
        """A model from its table; at most rounds x 2^(depth + 1) rows are read."""
        rows, index = nodes.collect(), {name: i for i, name in enumerate(names)}
        shape = (max((r["round"] for r in rows), default=0), max((r["node"] for r in rows), default=0) + 1)
        model = cls(base, np.full(shape, -1, np.int32), np.full(shape, np.inf), np.zeros(shape, bool), np.zeros(shape), np.zeros(shape, np.int64))
        for r in rows:
            at = r["round"] - 1, r["node"]
            model.value[at], model.rows[at], model.missing_left[at] = r["value"], r["rows"], r["missing_left"]
            if r["feature"] is not None:
                model.feature[at], model.threshold[at] = index[r["feature"]], r["threshold"]
        return model


def save_json(spark: SparkSession, text: str, path: str) -> None:
    """Write a JSON document as a one-line text table (works on any shared file system)."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(path)


def load_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


def rmse(sse: float, n: int) -> float:
    return math.sqrt(sse / n) if n else float("nan")
