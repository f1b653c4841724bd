"""Boosted regression trees over blocks of binned rows.

Every level of every tree reads all rows, so a row is kept small: one byte for
each feature, which tells the value's bin, and how far its label lies above the
prediction so far.
A large table then stays in the executors' memory from the first tree to the last.
Tasks add up labels by node, feature and bin; only these sums reach the driver,
which picks the splits.

The first tree learns the label, each later one whether a row lies above or below
its prediction: the gradient of the absolute error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that the borders of the bins are taken from; the trees learn from all rows.
BORDER_ROWS = 100_000
#: Rows of a block.
BLOCK_ROWS = 1 << 17

#: A tree's levels: for each node the feature it looks at and the last bin that goes left.
Levels = list[tuple[np.ndarray, np.ndarray]]


def borders(values: np.ndarray, bins: int) -> np.ndarray:
    """Upper ends of all bins but the last: one bin for each value, or about equally full ones where values are many."""
    found, counts = np.unique(values, return_counts=True)
    between = (found[:-1] + found[1:]) / 2
    if len(found) <= bins:
        return between
    kept, share = [], len(values) / bins
    upto, wanted = np.cumsum(counts).tolist(), share
    for i in range(len(between)):
        if abs(upto[i] - wanted) < abs(upto[i + 1] - wanted):
            kept.append(i)
            wanted += share
    return between[kept]


def binned(columns: list[np.ndarray], ends: list[np.ndarray]) -> np.ndarray:
    """Bins of all features, one row a feature."""
    return np.stack([np.searchsorted(end, column).astype(np.uint8) for column, end in zip(columns, ends)])


def descend(rows: np.ndarray, levels: Levels) -> np.ndarray:
    """Number of the node, from the left, that each row reaches below the given levels."""
    n, flat = rows.shape[1], rows.reshape(-1)
    at, place = np.zeros(n, np.intp), np.arange(n)
    for feature, last in levels:
        at = 2 * at + (flat.take((feature * n).take(at) + place) > last.take(at))
    return at


@dataclass(frozen=True)
class Tree:
    levels: Levels
    values: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return self.values[descend(rows, self.levels)]


@dataclass(frozen=True)
class Model:
    """Weighted trees, and the borders of the bins that they read."""

    ends: list[np.ndarray]
    trees: list[Tree]

    def predicted(self, *features: str) -> Column:
        """The prediction for each row from its features, in the order of training."""
        @F.pandas_udf("double")
        def score(*columns: pd.Series) -> pd.Series:
            rows = binned([c.to_numpy() for c in columns], self.ends)
            return pd.Series(sum(tree.predict(rows).astype(float) for tree in self.trees))

        return score(*features)


def _blocks(train: DataFrame, features: list[str], label: str, ends: list[np.ndarray]):
    """Blocks of (bins, gaps); with zero predicted, the gaps are the labels."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def block() -> pa.RecordBatch:
            rows, labels = (np.concatenate(p, axis=-1) for p in zip(*parts))
            return pa.RecordBatch.from_pydict({"rows": [rows.tobytes()], "gaps": [labels.astype(np.float32).tobytes()]})

        for batch in batches:
            *columns, labels = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            parts.append((binned(columns, ends), labels))
            size += len(labels)
            if size >= BLOCK_ROWS:
                yield block()
                parts, size = [], 0
        if size:
            yield block()

    def unpack(packed) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.frombuffer(packed.gaps, np.float32)
        return np.frombuffer(packed.rows, np.uint8).reshape(-1, len(gaps)), gaps

    return train.select(*features, label).mapInArrow(pack, "rows binary, gaps binary").rdd.map(unpack)


def _sums(blocks, levels: Levels, features: int, bins: int, first: bool) -> np.ndarray:
    """Number of rows and sum of targets by node, feature and bin, for the nodes below the given levels."""
    nodes = 1 << len(levels)

    def add_up(part) -> Iterator[np.ndarray]:
        total = np.zeros((2, features, nodes, bins))
        for rows, gaps in part:
            node = descend(rows, levels)
            start = node * bins if first else (2 * node + (gaps >= 0)) * bins
            for i in range(features):
                place = start + rows[i]
                if first:
                    total[0, i] += np.bincount(place, minlength=nodes * bins).reshape(nodes, bins)
                    total[1, i] += np.bincount(place, gaps, nodes * bins).reshape(nodes, bins)
                else:  # all targets are 1 or -1, so counting both is enough
                    below, above = np.bincount(place, minlength=2 * nodes * bins).reshape(nodes, 2, bins).swapaxes(0, 1)
                    total[0, i] += above + below
                    total[1, i] += above - below
        yield total

    return blocks.mapPartitions(add_up).treeReduce(np.add).swapaxes(1, 2)


def _split(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node the feature and last left bin that leave the least variance, and the means left and right."""
    (count, total), bins = sums.cumsum(-1), sums.shape[-1]
    every, whole = count[..., -1:], total[..., -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = total**2 / count + (whole - total)**2 / (every - count) - whole**2 / every
        gain = np.where((count > 0) & (count < every), gain, 0).reshape(len(count), -1)
        best = gain.argmax(1)
        node, feature, last = np.arange(len(best)), best // bins, best % bins
        last = np.where(gain[node, best] > 0, last, bins - 1)  # a node without a useful split sends all its rows left
        n, s = count[node, feature, last], total[node, feature, last]
        means = np.stack([s / n, (whole[:, 0, 0] - s) / (every[:, 0, 0] - n)], 1)
    return feature, last, np.nan_to_num(means, posinf=0, neginf=0).ravel()


def fit(train: DataFrame, features: list[str], label: str, trees: int, depth: int, bins: int, step: float, seed: int) -> Model:
    """Learn ``label`` from all rows; features and label are doubles without nulls."""
    rows = train.count()
    if not rows:
        raise ValueError("there are no rows to learn from")
    some = train.select(*features).sample(min(1.0, BORDER_ROWS / rows), seed).toPandas()
    ends = [borders(some[f].to_numpy(), bins) for f in features]
    blocks, before = _blocks(train, features, label, ends).persist(StorageLevel.MEMORY_AND_DISK), None
    grown: list[Tree] = []
    for _ in range(trees):
        levels: Levels = []
        for _ in range(depth):
            feature, last, values = _split(_sums(blocks, levels, len(features), bins, not grown))
            levels.append((feature, last))
            if before is not None:
                before.unpersist()
        tree = Tree(levels, (values * (step if grown else 1.0)).astype(np.float32))
        grown.append(tree)
        before, blocks = blocks, blocks.map(lambda block, tree=tree: (block[0], block[1] - tree.predict(block[0]))).persist(StorageLevel.MEMORY_AND_DISK)
    before.unpersist()
    return Model(ends, grown)
