"""Isolation forest: how unusual a row is, learned without labels.

A random tree cuts a few sampled rows apart; what lies far from the rest is
alone after few cuts.  The trees grow as one Spark job from small samples of
all rows; the fitted forest is a table of at most a few ten thousand nodes,
and scoring is a narrow projection.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Number of trees, and rows that each learns from on average; both are fixed whatever the input's size.
TREES, SAMPLE = 100, 256
_NODES = "tree int, node int, feature int, cut double, below int, depth double"


def _usual_depth(rows: int) -> float:
    """Mean number of cuts until a row is alone among ``rows`` random ones."""
    return 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 2 else float(max(rows - 1, 0))


def _finite(values: np.ndarray) -> np.ndarray:
    return np.where(np.isfinite(values), values, np.nan)


def _grow(sample: np.ndarray, seed: int) -> list[tuple]:
    """The nodes of one tree: ``feature`` (-1 for a leaf), ``cut``, the node ``below`` it (the next one: not below), ``depth`` in usual depths."""
    rng = np.random.default_rng(seed)
    usual, limit = _usual_depth(len(sample)) or 1.0, int(np.ceil(np.log2(max(len(sample), 2))))
    nodes, open_nodes = [None], [(0, sample, 0)]
    while open_nodes:
        place, rows, depth = open_nodes.pop()
        known = np.isfinite(rows).any(axis=0)
        spread = np.zeros(rows.shape[1])
        spread[known] = np.nanmax(rows[:, known], axis=0) - np.nanmin(rows[:, known], axis=0)
        wide = np.flatnonzero(np.isfinite(spread) & (spread > 0))
        if depth == limit or len(rows) < 2 or not len(wide):
            nodes[place] = (-1, 0.0, place, float(depth + _usual_depth(len(rows))) / usual)
            continue
        feature = int(rng.choice(wide))
        column = rows[:, feature]
        cut = float(np.nanmax(column) - rng.uniform(0, spread[feature]))
        below = column < cut
        nodes[place] = (feature, cut, len(nodes), 0.0)
        open_nodes += [(len(nodes), rows[below], depth + 1), (len(nodes) + 1, rows[~below], depth + 1)]
        nodes += [None, None]
    return nodes


def fit_forest(rows: DataFrame, key: str, readings: Sequence[str], trees: int = TREES, sample: int = SAMPLE, seed: int = 0) -> DataFrame:
    """The nodes of a forest that knows the usual ``readings``; see ``save_forest``.

    The ``trees`` * ``sample`` rows with the least hash of ``key`` are dealt to
    the trees, so that reruns agree.  Nothing else than the readings is learned
    from.  A missing or infinite one counts as high.
    """
    values = F.array(*(F.col(c).cast("double") for c in readings)).alias("values")
    drawn = rows.select(F.xxhash64(F.col(key), F.lit(seed)).alias("_draw"), values).orderBy("_draw", "values").limit(trees * sample)

    def grow(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        values = _finite(np.array([[np.nan if x is None else x for x in row] for row in frame.sort_values("_draw")["values"]], dtype=float))
        nodes = _grow(values, seed + int(key[0]))
        return pd.DataFrame([(key[0], i, *node) for i, node in enumerate(nodes)], columns=["tree", "node", "feature", "cut", "below", "depth"])

    return drawn.withColumn("tree", F.pmod(F.xxhash64("_draw"), F.lit(trees)).cast("int")).groupBy("tree").applyInPandas(grow, _NODES)


def save_forest(forest: DataFrame, path: str) -> None:
    """Save a fitted forest; an existing ``path`` is an error."""
    forest.coalesce(1).write.parquet(path)


def load_forest(spark: SparkSession, path: str) -> DataFrame:
    """A saved forest."""
    return spark.read.schema(_NODES).parquet(path)


def unusualness(forest: DataFrame, readings: Sequence[str]) -> Column:
    """A score between 0 and 1 for each row, higher the less it resembles the rows that the forest knows; never null.

    ``forest`` is a saved one.  Without any rows to learn from, all rows score 0.5.
    """
    nodes = forest.orderBy("tree", "node").toPandas()
    # Node numbers of all trees in one list.
    roots = np.flatnonzero(nodes["node"].to_numpy() == 0)
    start = np.repeat(roots, np.diff(np.append(roots, len(nodes))))
    feature, cut, depth = (nodes[c].to_numpy() for c in ("feature", "cut", "depth"))
    below = nodes["below"].to_numpy() + start
    leaf = feature < 0

    @F.pandas_udf("double")
    def score(frame: pd.DataFrame) -> pd.Series:
        values = _finite(frame.to_numpy(dtype=float, na_value=np.nan))
        total, rows = np.zeros(len(values)), np.arange(len(values))
        for root in roots:
            at = np.full(len(values), root)
            while not leaf[at].all():
                at = np.where(leaf[at], at, below[at] + ~(values[rows, feature[at]] < cut[at]))
            total += depth[at]
        return pd.Series(2.0 ** -(total / len(roots) if len(roots) else total + 1))

    return score(F.struct(*(F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(readings))))
