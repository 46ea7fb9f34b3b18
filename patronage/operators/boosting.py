"""Boosted trees for many settings at once, grown on binned histograms.

A search fits hundreds of models to the same customers.  Fitted one by one,
each tree level of each model is a Spark job.  Here all fits advance together:
one job a level sums gradients per node, feature and bin for every fit, finds
each node's best split next to the data, and returns only the splits.

Customers are packed into blocks of binned features.  A block is a row that
tasks work on with numpy.  Blocks stay in the executors' memory; their predictions
are brought up to date and written to the shared folder every few rounds, so a lost
executor costs little.  A look-up is one plain RDD job, since a tree needs several
and planning a query for each would take longer than the sums.

Trees grow leaf by leaf, always the open leaf with the largest gain, up to a
number of leaves, a depth or both.  Splits of leaves that may be next are
looked up ahead, level by level.  As soon as the customers below a node are no more than
a block, one task gets them and looks up all splits below it, so most trees need few jobs.  Up to ``LOCAL_ROWS``
customers need none of that: a task sums their bins sooner than a job starts.  Their models
grow in one job, each in a task of its own, with the same trees.
Finished models become ordinary MLlib models, for scoring inside the JVM.
"""

from __future__ import annotations

import heapq
import json
import math
import pickle
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.storage import ensure_checkpoint_dir, ship_package

BINS = 128
# Customers in one block, and rounds between two updates of the stored predictions.
BLOCK_ROWS = 50_000
REFRESH = 10
# Up to so many customers a task grows a whole model; binned, they take about 50 bytes each.
LOCAL_ROWS = 1_000_000
# What a look-up returns for a fit beside the splits below single nodes.
LEVEL, LOSS = -1, -2


@dataclass(frozen=True)
class Fit:
    """One model: what it learns, from which rows, and how.

    Rows whose ``split`` column equals ``held`` are held out and decide when to
    stop: after ``patience`` rounds without a gain.  Rows where it equals ``unseen``
    have no part in the fit.  Without ``split`` all rows train and all rounds run.
    """

    kind: str
    label: str
    split: str | None = None
    held: float | None = None
    unseen: float | None = None
    positive_weight: float = 1.0
    rounds: int = 500
    depth: int = 6
    leaves: int = 1 << 30
    rate: float = 0.05
    subsample: float = 0.8
    colsample: float = 0.8
    min_rows: int = 1
    l1: float = 0.0
    l2: float = 1.0
    patience: int = 50
    seed: int = 42


@dataclass
class Tree:
    """Nodes as parallel lists; a leaf has feature -1."""

    feature: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    rows: list[float] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)

    def add(self, value: float, rows: float) -> int:
        for column, start in zip((self.feature, self.cut, self.left, self.right, self.value, self.rows, self.gain), (-1, 0, -1, -1, value, rows, -1.0)):
            column.append(start)
        return len(self.feature) - 1

    def places(self, bins: np.ndarray, start: np.ndarray | None = None) -> np.ndarray:
        """The leaf of every row of binned features, below the node where it ``start``s."""
        feature, cut = np.array(self.feature), np.array(self.cut)
        below = np.concatenate([self.right, self.left])
        at = np.zeros(len(bins), dtype=np.int64) if start is None else start.copy()
        moving, flat, width = np.flatnonzero(feature[at] >= 0), bins.reshape(-1), bins.shape[1]
        node = at[moving]
        while len(moving):
            node = below[(flat[moving * width + feature[node]] <= cut[node]) * len(feature) + node]
            at[moving] = node
            further = feature[node] >= 0
            moving, node = moving[further], node[further]
        return at


@dataclass
class Boosted:
    """A fitted model: a first constant, then trees that add ``rate`` times their value."""

    fit: Fit
    start: float
    trees: list[Tree] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)

    @property
    def best_round(self) -> int:
        """Number of trees with the smallest loss on the held-out rows."""
        return int(np.argmin(self.losses)) if self.losses else len(self.trees)

    @property
    def finished(self) -> bool:
        waited = bool(self.losses) and len(self.losses) - 1 - self.best_round >= self.fit.patience
        return waited or len(self.trees) >= self.fit.rounds


def leaf_value(g: float, h: float, l1: float, l2: float) -> float:
    return -math.copysign(max(abs(g) - l1, 0), g) / (h + l2 + 1e-12)


def _worth(g, h, l1: float, l2: float):
    return np.maximum(np.abs(g) - l1, 0) ** 2 / (h + l2 + 1e-12)


def best_splits(sums: np.ndarray, fit: Fit, features: np.ndarray) -> np.ndarray:
    """The best split of each node from its sums (nodes, 3, features, bins) of gradient, curvature and rows.

    Returns for each node: gain, feature, cut, then gradient, curvature and
    rows of the left part and of the whole.  Equal gains go to the first
    feature and the lowest cut; without a split the gain is 0.
    """
    left = np.cumsum(sums, axis=3)[..., :-1]
    whole = sums[:, :, :1].sum(axis=3, keepdims=True)
    right = whole - left
    gain = _worth(left[:, 0], left[:, 1], fit.l1, fit.l2) + _worth(right[:, 0], right[:, 1], fit.l1, fit.l2)
    gain = gain - _worth(whole[:, 0], whole[:, 1], fit.l1, fit.l2)
    allowed = (left[:, 2] >= fit.min_rows) & (right[:, 2] >= fit.min_rows) & features[None, :, None]
    flat = np.where(allowed & (gain > 1e-9), gain, 0).reshape(len(sums), -1)
    at = flat.argmax(axis=1)
    node, bins = np.arange(len(sums)), left.shape[3]
    own = left.reshape(len(sums), 3, -1)[node, :, at]
    return np.column_stack([flat[node, at], at // bins, at % bins, own, whole[:, :, 0, 0]])


class Grower:
    """Grows one tree from split look-ups that arrive a batch at a time.

    ``known`` holds a row of :func:`best_splits` for every node looked up so far,
    also for nodes that in the end are leaves or don't come up.
    """

    def __init__(self, fit: Fit, rows: float = math.inf):
        """``rows`` is about how many rows the tree is grown from, if known."""
        self.fit = fit
        self.plan = Tree()
        self.plan.add(0.0, 0.0)
        self.depth, self.rows, self.known = [0], [rows], {}

    def learn(self, node: int, found: np.ndarray) -> None:
        self.known[node] = found
        gain, feature, cut = found[:3]
        if gain > 0 and self.depth[node] < self.fit.depth:
            self.plan.feature[node], self.plan.cut[node] = int(feature), int(cut)
            self.plan.left[node], self.plan.right[node] = self.plan.add(0, 0), self.plan.add(0, 0)
            self.depth += [self.depth[node] + 1] * 2
            self.rows += [found[5], found[8] - found[5]]

    def learn_below(self, node: int, found: list[tuple[int, np.ndarray]]) -> None:
        """Take over what another grower learned that had ``node`` as its root."""
        here, other = {0: node}, Grower(replace(self.fit, depth=self.fit.depth - self.depth[node]))
        for below, split in found:
            other.learn(below, split)
            self.learn(here[below], split)
            if other.plan.feature[below] >= 0:
                here[other.plan.left[below]] = self.plan.left[here[below]]
                here[other.plan.right[below]] = self.plan.right[here[below]]

    def grow(self) -> tuple[list[int], Tree]:
        """The tree as far as it is known, and the nodes to look up before it is final."""
        if 0 not in self.known:
            return [0], Tree()
        fit, out, missing = self.fit, Tree(), []

        def put(node: int, g: float, h: float, rows: float) -> None:
            place = out.add(leaf_value(g, h, fit.l1, fit.l2), rows)
            if self.depth[node] >= fit.depth or rows < 2 * fit.min_rows:
                return
            if node not in self.known:
                missing.append(node)
            elif self.known[node][0] > 0:
                heapq.heappush(waiting, (-self.known[node][0], place, node))

        waiting: list[tuple[float, int, int]] = []
        put(0, *self.known[0][6:9].tolist())
        leaves = 1
        while waiting and leaves < fit.leaves:
            _, place, node = heapq.heappop(waiting)
            gain, feature, cut, g, h, rows, *whole = self.known[node].tolist()
            out.feature[place], out.cut[place], out.gain[place] = int(feature), int(cut), gain
            out.left[place] = len(out.feature)
            put(self.plan.left[node], g, h, rows)
            out.right[place] = len(out.feature)
            put(self.plan.right[node], whole[0] - g, whole[1] - h, whole[2] - rows)
            leaves += 1
        return missing, out


def _gradients(fit: Fit, label: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and second derivative and loss of each row."""
    if fit.kind == "regression":
        return margin - label, np.ones(len(label)), (margin - label) ** 2
    weight = np.where(label > 0, fit.positive_weight, 1.0)
    chance = 1 / (1 + np.exp(-margin))
    loss = np.logaddexp(0, np.where(label > 0, -margin, margin))
    return weight * (chance - label), np.maximum(weight * chance * (1 - chance), 1e-16), weight * loss


class Booster:
    """Fits many models to one table of customers."""

    def __init__(
        self, rows: DataFrame, features: list[str], columns: list[str], block_rows: int = BLOCK_ROWS, local_rows: int = LOCAL_ROWS
    ):
        """``rows`` has numeric ``features`` without nulls, and the label and split ``columns``."""
        self.spark, self.features, self.columns, self.block_rows = rows.sparkSession, features, columns, block_rows
        ship_package(self.spark)
        ensure_checkpoint_dir(self.spark)
        shares = [i / BINS for i in range(1, BINS)]
        self.edges = [sorted(set(cuts)) for cuts in rows.approxQuantile(features, shares, 0.001)]
        count = rows.count()
        self.blocks, self.local = max(1, -(-count // block_rows)), count <= max(local_rows, block_rows)
        edges, names = self.edges, [*features, *columns]

        def pack(block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values(names, kind="stable")
            binned = [np.searchsorted(e, block[f], side="left") for e, f in zip(edges, features)]
            values = block[columns].to_numpy(float)
            made = (len(block), np.column_stack(binned).astype(np.uint8).tobytes(), values.tobytes())
            return pd.DataFrame([(int(block["_block"].iloc[0]), *made)], columns=["block", "n", "bins", "columns"])

        place = F.pmod(F.xxhash64(*names), F.lit(self.blocks)).cast("int")
        numbers = [F.col(c).cast("double").alias(c) for c in names]
        self.packed = (
            rows.select(*numbers).withColumn("_block", place)
            .groupBy("_block").applyInPandas(pack, "block int, n int, bins binary, columns binary").checkpoint()
        )

    def run(self, fits: list[Fit], until: int | None = None, models: list[Boosted] | None = None) -> list[Boosted]:
        """Fit all models, or carry ``models`` on, until they are finished or have ``until`` trees."""
        if models is None:
            means = {}
            for name, kind in {(f.label, f.kind) for f in fits}:
                means[name, kind] = self._mean(name) if kind == "regression" else 0.0
            models = [Boosted(f, means[f.label, f.kind]) for f in fits]
        active = lambda: [i for i, m in enumerate(models) if not m.finished and (until is None or len(m.trees) < until)]
        if self.local:
            return self._run_here(models, active(), until)
        state = groups = None
        while going := active():
            if groups is None or {i for g in groups for i in g} != set(going):
                # Some fits have finished: the others share all tasks anew.
                old, (state, groups) = state, self._state(models, going)
            else:
                old, state = state, self._refreshed(state, models, stored)
            state.persist(StorageLevel.MEMORY_AND_DISK)
            state.checkpoint()
            stored = {i: len(models[i].trees) for i in going}
            for _ in range(REFRESH):
                if going := [i for i in active() if i in stored]:
                    self._round(state, models, going, stored)
                if old is not None:
                    old.unpersist()
                    old = None
        if state is not None:
            state.unpersist()
        return models

    def _run_here(self, models: list[Boosted], going: list[int], until: int | None) -> list[Boosted]:
        """Every fit is a task's own matter from its first tree to its last."""
        if not going:
            return models
        parts = min(len(going), 4 * self.spark.sparkContext.defaultParallelism)
        shared, columns, width = self.spark.sparkContext.broadcast({i: models[i] for i in going}), self.columns, len(self.features)

        def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            blocks = []
            for rows in batches:
                for part, block, data, values in zip(rows["part"], rows["block"], rows["bins"], rows["columns"]):
                    bins = np.frombuffer(data, dtype=np.uint8).reshape(-1, width)
                    blocks.append((block, bins, dict(zip(columns, np.frombuffer(values).reshape(len(bins), -1).T))))
            blocks.sort(key=lambda b: b[0])
            for i in going[part::parts] if blocks else []:
                yield pd.DataFrame({"fit": [i], "model": [zlib.compress(pickle.dumps(grow_on_blocks(shared.value[i], blocks, until)), 1)]})

        part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
        spread = self.packed.select(part, "block", "bins", "columns").repartitionById(parts, "part")
        for row in spread.mapInPandas(grow, "fit int, model binary").toLocalIterator(prefetchPartitions=True):
            grown = pickle.loads(zlib.decompress(row["model"]))
            models[row["fit"]].trees, models[row["fit"]].losses = grown.trees, grown.losses
        return models

    def _mean(self, name: str) -> float:
        at, width = self.columns.index(name), len(self.columns)

        def sums(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in blocks:
                yield pd.DataFrame({"s": [np.frombuffer(c).reshape(-1, width)[:, at].sum() for c in rows["columns"]], "n": rows["n"]})

        total = self.packed.mapInPandas(sums, "s double, n long").agg(F.sum("s"), F.sum("n")).first()
        return total[0] / total[1] if total[1] else 0.0

    def _state(self, models: list[Boosted], going: list[int]) -> tuple[RDD, list[list[int]]]:
        """Blocks with the current predictions of the fits, and the groups of fits that are split among tasks.

        Each partition has blocks of one group: (block, bins, columns, predictions by fit).
        """
        tasks = self.spark.sparkContext.defaultParallelism
        parts = min(self.blocks, tasks)
        groups = [g.tolist() for g in np.array_split(going, min(max(1, tasks // parts), len(going)))]
        shared, width = self.spark.sparkContext.broadcast({i: models[i] for i in going}), len(self.features)

        def predict(row: tuple) -> tuple:
            group, block, data, values = row
            bins = np.frombuffer(data, dtype=np.uint8).reshape(-1, width)
            return block, data, values, {i: predicted(shared.value[i], bins) for i in groups[group]}

        group = F.explode(F.sequence(F.lit(0), F.lit(len(groups) - 1))).alias("group")
        spread = self.packed.select(group, "block", "bins", "columns")
        spread = spread.repartitionById(parts * len(groups), (F.col("group") * parts + F.col("block") % parts).cast("int"))
        return spread.rdd.map(lambda r: predict((r[0], r[1], bytes(r[2]), bytes(r[3])))), groups

    def _refreshed(self, state: RDD, models: list[Boosted], stored: dict[int, int]) -> RDD:
        """``state`` with the trees that were grown since it was ``stored``."""
        recent = self.spark.sparkContext.broadcast({i: (models[i].fit.rate, models[i].trees[n:]) for i, n in stored.items()})
        width = len(self.features)

        def add(row: tuple) -> tuple:
            block, data, values, margins = row
            bins = np.frombuffer(data, dtype=np.uint8).reshape(-1, width)
            return block, data, values, {i: with_trees(margin, bins, *recent.value[i]) for i, margin in margins.items()}

        return state.map(add)

    def _round(self, state: DataFrame, models: list[Boosted], going: list[int], stored: dict[int, int]) -> None:
        """Grow one more tree for every fit."""
        # Every tree has about as many rows as the one before.
        growers = {i: Grower(models[i].fit, *[t.rows[0] for t in models[i].trees[-1:]]) for i in going}
        wanted, first = {i: [0] for i in going}, True
        while wanted:
            for (i, node), found in self._look_up(state, models, growers, wanted, stored, first):
                if node == LOSS:
                    models[i].losses.append(found)
                elif node == LEVEL:
                    for one, split in found:
                        growers[i].learn(one, split)
                else:
                    growers[i].learn_below(node, found)
            first, wanted = False, {}
            for i, grower in list(growers.items()):
                missing, tree = grower.grow()
                if missing:
                    wanted[i] = missing
                else:
                    models[i].trees.append(tree)
                    del growers[i]

    def _look_up(self, state, models, growers, wanted, stored, with_loss) -> list[tuple]:
        """Best splits of the wanted nodes, and of all nodes below those whose rows fit in a block.

        Returns ((fit, node), splits below that node), ((fit, LEVEL), splits of the larger
        nodes) and ((fit, LOSS), loss on the held-out rows).
        """
        sent, keys = {}, []
        for i, nodes in wanted.items():
            small = [n for n in nodes if growers[i].rows[n] <= self.block_rows]
            large = [n for n in nodes if growers[i].rows[n] > self.block_rows]
            fit, number = models[i].fit, len(models[i].trees)
            sent[i] = (fit, models[i].trees[stored[i] :], number, growers[i].plan, large, {n: growers[i].depth[n] for n in small})
            keys += [(i, n) for n in [*small, *[LEVEL] * bool(large), *[LOSS] * (with_loss and fit.split is not None)]]
        columns, width, place = self.columns, len(self.features), {key: n for n, key in enumerate(keys)}

        def add_up(blocks: Iterator[tuple]) -> Iterator[tuple]:
            levels = {}
            for block, data, values, margins in sorted(blocks, key=lambda b: b[0]):
                bins = np.frombuffer(data, dtype=np.uint8).reshape(-1, width)
                named = dict(zip(columns, np.frombuffer(values).reshape(len(bins), -1).T))
                for i in margins.keys() & sent.keys():
                    fit, recent, number, plan, large, small = sent[i]
                    rows, g, h, *loss = _drawn(block, bins, named, with_trees(margins[i], bins, fit.rate, recent), fit, number)
                    if (i, LOSS) in place:
                        yield (i, LOSS), (block, loss)
                    drawn = bins[rows]
                    at = plan.places(drawn)
                    if large:
                        sums = _sums(np.ascontiguousarray(drawn.T), g, h, at, large, fit)
                        first, total = levels.get(i, (block, 0.0))
                        levels[i] = first, total + sums
                    for node in small:
                        own = at == node
                        yield (i, node), (block, (drawn[own], g[own], None if fit.kind == "regression" else h[own]))
            for i, (first, sums) in levels.items():
                yield (i, LEVEL), (first, _slim(sums, sent[i][0], _feature_sample(sent[i][0], sent[i][2], width)))

        def merge(found: tuple) -> tuple:
            (i, node), parts = found
            fit, _, number, _, large, small = sent[i]
            parts, features = [p for _, p in sorted(parts, key=lambda p: p[0])], _feature_sample(fit, number, width)
            if node == LOSS:
                loss, weight = np.sum(parts, axis=0).tolist()
                return (i, node), loss / weight if weight else None
            if node == LEVEL:
                return (i, node), list(zip(large, best_splits(sum(_full(p, features) for p in parts), fit, features)))
            return (i, node), splits_below(replace(fit, depth=fit.depth - small[node]), features, parts)

        tasks = min(len(keys), self.spark.sparkContext.defaultParallelism)
        found = state.mapPartitions(add_up).groupByKey(tasks, lambda key: place[key] % tasks).map(merge).collect()
        return sorted((f for f in found if f[1] is not None), key=lambda f: f[0])

    def held_out_scores(self, models: list[Boosted], unseen: bool = False) -> DataFrame:
        """``fit``, ``score`` and ``label`` of every held-out (or unseen) row, at each model's best round."""
        shared, columns, width = self.spark.sparkContext.broadcast(models), self.columns, len(self.features)

        def score(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in blocks:
                for data, values in zip(rows["bins"], rows["columns"]):
                    bins = np.frombuffer(data, dtype=np.uint8).reshape(-1, width)
                    named = dict(zip(columns, np.frombuffer(values).reshape(len(bins), -1).T))
                    for i, m in enumerate(shared.value):
                        held = named[m.fit.split] == (m.fit.unseen if unseen else m.fit.held)
                        yield pd.DataFrame({"fit": i, "score": predicted(m, bins[held], m.best_round), "label": named[m.fit.label][held]})

        return self.packed.mapInPandas(score, "fit int, score double, label double")

    def to_mllib(self, model: Boosted, path: str) -> GBTRegressionModel | GBTClassificationModel:
        """Save a model in MLlib's format under ``path`` and load it."""
        return save_as_mllib(self.spark, model, self.edges, path)


def predicted(model: Boosted, bins: np.ndarray, rounds: int | None = None) -> np.ndarray:
    return with_trees(np.full(len(bins), model.start), bins, model.fit.rate, model.trees[:rounds])


def with_trees(margin: np.ndarray, bins: np.ndarray, rate: float, trees: list[Tree]) -> np.ndarray:
    """Predictions after some more trees."""
    out = margin.copy()
    for tree in trees:
        out += rate * np.array(tree.value)[tree.places(bins)]
    return out


def grow_here(model: Boosted, bins: np.ndarray, named: dict[str, np.ndarray], until: int | None) -> Boosted:
    """Grow a model's trees on a block that holds all rows."""
    return grow_on_blocks(model, [(0, bins, named)], until)


def grow_on_blocks(model: Boosted, blocks: list[tuple[int, np.ndarray, dict[str, np.ndarray]]], until: int | None) -> Boosted:
    """Grow a model's trees on blocks (number, bins, columns) that together hold all rows."""
    margins, fit = [predicted(model, bins) for _, bins, _ in blocks], model.fit
    while not model.finished and (until is None or len(model.trees) < until):
        number, grower, parts, measured = len(model.trees), Grower(fit), [], []
        for (block, bins, named), margin in zip(blocks, margins):
            rows, g, h, *loss = _drawn(block, bins, named, margin, fit, number)
            parts.append((bins[rows], g, h))
            measured.append(loss)
        loss, weight = np.sum(measured, axis=0).tolist()
        if weight:
            model.losses.append(loss / weight)
        grower.learn_below(0, splits_below(fit, _feature_sample(fit, number, parts[0][0].shape[1]), parts))
        _, tree = grower.grow()
        model.trees.append(tree)
        for (_, bins, _), margin in zip(blocks, margins):
            margin += fit.rate * np.array(tree.value)[tree.places(bins)]
    return model


def _feature_sample(fit: Fit, number: int, width: int) -> np.ndarray:
    """The features that tree ``number`` may split on."""
    order = np.random.default_rng([fit.seed, number]).permutation(width)
    return np.isin(np.arange(width), order[: max(1, round(fit.colsample * width))])


def _drawn(block, bins, named, margin, fit, number) -> tuple[np.ndarray, np.ndarray, np.ndarray, float, float]:
    """Rows of a block that tree ``number`` grows from, their derivatives, and loss and weight of the held-out rows."""
    label = named[fit.label]
    g, h, loss = _gradients(fit, label, margin)
    held = named[fit.split] == fit.held if fit.split else np.zeros(len(bins), dtype=bool)
    weight = np.where((label > 0) & (fit.kind == "classification"), fit.positive_weight, 1.0)
    measured = float(loss[held].sum()), float(weight[held].sum())
    if fit.unseen is not None:
        held = held | (named[fit.split] == fit.unseen)
    rows = np.flatnonzero(~held & (np.random.default_rng([fit.seed, number, block, 1]).random(len(bins)) < fit.subsample))
    return rows, g[rows], h[rows], *measured


def _sums(bins: np.ndarray, g: np.ndarray, h: np.ndarray | None, at: np.ndarray, nodes: list[int], fit: Fit) -> np.ndarray:
    """Sums over the rows that are ``at`` one of the nodes: (nodes, 3, features, bins) of gradient, curvature and rows.

    ``bins`` has a row for each feature.
    """
    slots = np.full(max(at.max(initial=0), *nodes) + 1, -1)
    slots[nodes] = np.arange(len(nodes)) * BINS
    first = slots[at]
    rows = np.flatnonzero(first >= 0)
    if len(rows) < len(at):
        first, bins, g, h = first[rows], bins[:, rows], g[rows], None if h is None else h[rows]
    sums, size = np.empty((len(nodes), 3, len(bins), BINS)), len(nodes) * BINS
    for feature, own in enumerate(bins):
        cell = first + own
        count = np.bincount(cell, minlength=size)
        # In a regression every row has curvature 1.
        curvature = count if fit.kind == "regression" else np.bincount(cell, h, size)
        for i, part in enumerate((np.bincount(cell, g, size), curvature, count)):
            sums[:, i, feature] = part.reshape(len(nodes), BINS)
    return sums


def splits_below(fit: Fit, features: np.ndarray, parts: list[tuple]) -> list[tuple[int, np.ndarray]]:
    """All splits that a tree over these (bins, gradient, curvature) rows may need, in the order of looking them up."""
    grower, missing, found = Grower(fit), [0], []
    sent = np.flatnonzero(_sent(features))
    by_feature = [np.ascontiguousarray(bins.T[sent]) for bins, _, _ in parts]
    at = [np.zeros(len(bins), dtype=np.int64) for bins, _, _ in parts]
    while missing:
        at = [grower.plan.places(bins, start) for (bins, _, _), start in zip(parts, at)]
        sums = sum(_sums(own, g, h, place, missing, fit) for own, (_, g, h), place in zip(by_feature, parts, at))
        splits = best_splits(sums, fit, features[sent])
        splits[:, 1] = sent[splits[:, 1].astype(int)]
        for node, split in zip(missing, splits):
            grower.learn(node, split)
            found.append((node, split))
        missing, _ = grower.grow()
    return found


def _sent(features: np.ndarray) -> np.ndarray:
    """Features whose sums leave a task: those the tree may use, and the first, which gives the totals."""
    return features | (np.arange(len(features)) == 0)


def _slim(sums: np.ndarray, fit: Fit, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What is needed of :func:`_sums` to choose splits; the curvature of a regression is its number of rows."""
    sums = sums[:, :, _sent(features)]
    return sums[:, : 1 if fit.kind == "regression" else 2], sums[:, 2:].astype(np.int32)


def _full(slim: tuple[np.ndarray, np.ndarray], features: np.ndarray) -> np.ndarray:
    reals, rows = slim
    sums = np.zeros((len(rows), 3, len(features), BINS))
    sums[:, :, _sent(features)] = np.concatenate([reals, *[rows] * (3 - reals.shape[1])], axis=1)
    return sums


def save_as_mllib(spark: SparkSession, model: Boosted, edges: list[list[float]], path: str):
    """Write a model as MLlib stores boosted trees, then load it from there.

    MLlib's classifier takes half the log-odds, so leaves are halved for it.
    """
    regression = model.fit.kind == "regression"
    scale = 1.0 if regression else 0.5
    constant = Tree()
    constant.add(model.start, model.trees[0].rows[0] if model.trees else 1.0)
    trees = [(constant, 1.0), *[(t, model.fit.rate) for t in model.trees[: model.best_round]]]
    kind = "regression.GBTRegressionModel" if regression else "classification.GBTClassificationModel"
    about = {"class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel", "timestamp": 0, "sparkVersion": spark.version, "paramMap": {}, "defaultParamMap": {"impurity": "variance"}}
    nodes, members = [], []
    for number, (tree, weight) in enumerate(trees):
        members.append((number, json.dumps(about | {"uid": f"tree_{uuid.uuid4().hex[:12]}"}), weight))
        # MLlib wants a node's left child right after it.
        order, waiting = [], [0]
        while waiting:
            node = waiting.pop()
            order.append(node)
            if tree.feature[node] >= 0:
                waiting += [tree.right[node], tree.left[node]]
        new = {node: i for i, node in enumerate(order)}
        for node in order:
            value, rows, feature = scale * tree.value[node], float(tree.rows[node]), tree.feature[node]
            split = (feature, [float(edges[feature][tree.cut[node]])], -1) if feature >= 0 else (-1, [], -1)
            below = (new[tree.left[node]], new[tree.right[node]]) if feature >= 0 else (-1, -1)
            nodes.append((number, (new[node], value, 0.0, [rows, 0.0, 0.0], int(rows), tree.gain[node] / max(rows, 1.0), *below, split)))
    split_type = "struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>"
    node_type = f"struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long, gain: double, leftChild: int, rightChild: int, split: {split_type}>"
    spark.createDataFrame(nodes, f"treeID int, nodeData {node_type}").coalesce(1).write.mode("overwrite").parquet(posixpath.join(path, "data"))
    spark.createDataFrame(members, "_1 int, _2 string, _3 double").coalesce(1).write.mode("overwrite").parquet(posixpath.join(path, "treesMetadata"))
    own = about | {"class": f"org.apache.spark.ml.{kind}", "uid": f"boosted_{uuid.uuid4().hex[:12]}", "numFeatures": len(edges), "numTrees": len(trees)}
    own |= {} if regression else {"numClasses": 2}
    spark.createDataFrame([(json.dumps(own),)], "value string").coalesce(1).write.mode("overwrite").text(posixpath.join(path, "metadata"))
    return (GBTRegressionModel if regression else GBTClassificationModel).load(path)
