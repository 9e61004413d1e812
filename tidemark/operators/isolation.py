"""Isolation-forest outliers of one numeric column per series (Liu, Ting and Zhou, 2008).

Fitting: each series' baseline values are hash-sampled into ``trees`` subsamples of about
``sample`` values, and one pandas call per series builds its trees.

Scoring: on one column a tree is a step function of the value (the path length of the leaf
the value falls in). Each tree is its leftmost depth plus a depth change at each
split point, so the forest's total path length at ``x`` is a running sum over split points
``<= x``.

A forest has some ``trees * sample`` split points, many more than most series have rows. The call that builds it
therefore scores the series' rows too, and no forest is ever written. Only series with more than
``ordering.GROUP_ROWS`` rows are scored outside, by a union of split points and rows and a running total in value
order (``ordering.running_totals``): a group then holds no more than about ``trees * sample`` values.
"""

from __future__ import annotations

import bisect
import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.ordering import by_length, exact_quantiles, running_totals
from tidemark.operators.timeline import BASELINE, CURRENT
from tidemark.session import stored

EULER = 0.5772156649015329


def fast_uniform(seed: int, stream: int, key: str) -> F.Column:
    """A cheap deterministic draw in [0, 1) from a 64-bit hash of ``(seed, stream, key)``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(stream), F.col(key)), F.lit(1 << 32)).cast("double") / F.lit(float(1 << 32))


def average_path(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of ``n`` points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER) - 2.0 * (n - 1.0) / n


def _forest_builder(seed: int, trees: int):
    """The builder of all trees of one series; helpers are nested so they ship with it."""

    def path(n: float) -> float:
        if n <= 1:
            return 0.0
        if n == 2:
            return 1.0
        return 2.0 * (math.log(n - 1.0) + EULER) - 2.0 * (n - 1.0) / n

    def one_tree(xs: np.ndarray, tag: str):
        """One tree as its leftmost path length and the changes at each split point.

        The sample is sorted once, so a node is an index range and a split a bisection;
        nodes are visited in order with an explicit stack (left, split point, right).
        """
        values = sorted(xs.tolist())
        limit = max(1, math.ceil(math.log2(max(len(values), 2))))
        draws = np.random.default_rng([seed, zlib.crc32(tag.encode())]).random(2 ** (limit + 1)).tolist()
        used = 0
        depths: list = []
        splits: list = []
        stack: list = [("node", 0, len(values), 0)]
        while stack:
            item = stack.pop()
            if item[0] == "split":
                splits.append(item[1])
                continue
            _, lo, hi, depth = item
            a, b = values[lo], values[hi - 1]
            if depth >= limit or hi - lo <= 1 or a == b:
                depths.append(depth + path(hi - lo))
                continue
            p = a + draws[used] * (b - a)
            used += 1
            if p <= a:
                p = float(np.nextafter(a, b))
            cut = bisect.bisect_left(values, p, lo, hi)
            stack.append(("node", cut, hi, depth + 1))
            stack.append(("split", p))
            stack.append(("node", lo, cut, depth + 1))
        points = [None] + splits
        deltas = [depths[0]] + [depths[i + 1] - depths[i] for i in range(len(splits))]
        return points, deltas

    def build(prefix: str, values: np.ndarray, first: np.ndarray, slots: np.ndarray) -> tuple[list, list]:
        """Split points (None for a tree's leftmost depth) and depth changes of all trees.

        Each value goes into ``slots`` consecutive trees from its ``first`` one on.
        """
        copies = np.repeat(np.arange(len(values)), slots)
        nth = np.arange(len(copies)) - np.repeat(np.cumsum(slots) - slots, slots)
        tree = (first[copies] + nth) % trees
        order = np.argsort(tree, kind="stable")
        tree, drawn = tree[order], values[copies[order]]
        points: list = []
        deltas: list = []
        present, starts = np.unique(tree, return_index=True)
        for number, xs in zip(present.tolist(), np.split(drawn, starts[1:]), strict=True):
            p, d = one_tree(xs, f"{prefix}:{number}")
            points += p
            deltas += d
        return points, deltas

    return build


def _forest_emitter(key_names: list[str], build, value: str):
    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = {k: pdf[k].iloc[0] for k in key_names}
        points, deltas = build(
            ":".join(str(keys[k]) for k in key_names), pdf[value].to_numpy(dtype=float), pdf["_tm_first"].to_numpy(), pdf["_tm_slots"].to_numpy()
        )
        rows = {k: [keys[k]] * len(points) for k in key_names}
        return pd.DataFrame(rows | {"point": points, "delta": deltas})

    return emit


def _forest_scorer(key_names: list[str], build, value: str, trees: int, sample: int):
    """Builds a series' forest from its sampled rows and scores all of its rows."""
    path = average_path

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        drawn = pdf[pdf["_tm_slots"] > 0]
        prefix = ":".join(str(pdf[k].iloc[0]) for k in key_names)
        points, deltas = build(prefix, drawn[value].to_numpy(dtype=float), drawn["_tm_first"].to_numpy(), drawn["_tm_slots"].to_numpy())
        at = np.array([-np.inf if p is None else p for p in points])
        order = np.argsort(at, kind="stable")
        total = np.cumsum(np.array(deltas)[order])
        length = total[np.searchsorted(at[order], pdf[value].to_numpy(dtype=float), side="right") - 1] / trees
        usual = path(min(int(pdf["_tm_n"].iloc[0]), sample))
        out = pdf[[c for c in pdf.columns if not c.startswith("_tm_")]]
        return out.assign(score=2.0 ** (-length / usual) if usual > 0 else 0.5)

    return score


def _drawn(vals: DataFrame, trained: F.Column, keys: list[str], key: str, trees: int, sample: int, seed: int) -> DataFrame:
    """Rows of series with rows to train on, with their number ``_tm_n`` and the trees each row goes into.

    About ``sample * trees`` rows per series are kept; each goes into m consecutive trees from
    a random start, m = sample * trees / kept, so each tree gets about ``sample`` rows.
    """
    sizes = vals.where(trained).groupBy(*keys).agg(F.count(F.lit(1)).alias("_tm_n"))
    keep = F.least(F.lit(1.0), F.lit(float(sample * trees)) / F.col("_tm_n"))
    m = F.least(F.lit(float(trees)), F.lit(float(sample * trees)) / (F.col("_tm_n") * keep))
    slots = F.floor(m) + F.when(fast_uniform(seed, 2, key) < m - F.floor(m), F.lit(1)).otherwise(F.lit(0))
    return vals.join(sizes, keys).withColumns({
        "_tm_first": F.pmod(F.xxhash64(F.lit(seed), F.lit(3), F.col(key)), F.lit(trees)).cast("long"),
        "_tm_slots": F.when(trained & (fast_uniform(seed, 1, key) < keep), slots).otherwise(F.lit(0)).cast("long"),
    })


def fit_forest(
    train: DataFrame, keys: Sequence[str] = ("series_id",), value: str = "y", key: str = "obs_id",
    trees: int = 100, sample: int = 256, seed: int = 7,
) -> DataFrame:
    """The forest as step changes: ``(keys..., point, delta, psi)``; ``point`` NULL is a tree's base depth.

    It has about ``trees * sample`` rows per series and is read twice, so it is stored once.
    """
    keys = list(keys)
    vals = train.where(F.col(value).isNotNull()).select(*keys, key, F.col(value).cast("double").alias(value))
    rows = _drawn(vals, F.lit(True), keys, key, trees, sample, seed)
    schema = T.StructType(
        [vals.schema[k] for k in keys] + [T.StructField("point", T.DoubleType()), T.StructField("delta", T.DoubleType())]
    )
    steps = rows.where("_tm_slots > 0").select(*keys, value, "_tm_first", "_tm_slots").groupBy(*keys).applyInPandas(
        _forest_emitter(keys, _forest_builder(seed, trees), value), schema
    )
    psi = rows.groupBy(*keys).agg(F.least(F.max("_tm_n"), F.lit(sample)).cast("double").alias("psi"))
    return stored(steps.join(psi, keys))


def score_rows(
    rows: DataFrame, forest: DataFrame, keys: Sequence[str] = ("series_id",), value: str = "y",
    key: str = "obs_id", trees: int = 100,
) -> DataFrame:
    """Anomaly score ``2 ** (-E[h(x)] / c(psi))`` per row with a non-null ``value``."""
    keys = list(keys)
    c_psi = F.when(F.col("psi") <= 1, F.lit(0.0)).when(F.col("psi") == 2, F.lit(1.0)).otherwise(
        F.lit(2.0) * (F.log(F.col("psi") - 1.0) + F.lit(EULER)) - F.lit(2.0) * (F.col("psi") - 1.0) / F.col("psi")
    )
    base = forest.where(F.col("point").isNull()).groupBy(*keys).agg(
        F.sum("delta").alias("_tm_base"), F.max("psi").alias("psi")
    )
    points = forest.where(F.col("point").isNotNull()).select(
        *keys, F.col("point").alias("_tm_v"), F.lit(0).alias("_tm_kind"), F.lit(None).cast("long").alias(key), "delta"
    )
    vals = rows.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).cast("double").alias("_tm_v"), F.lit(1).alias("_tm_kind"), F.col(key), F.lit(0.0).alias("delta")
    )
    both = points.unionByName(vals)
    cum = running_totals(both, keys, ["_tm_v", "_tm_kind", key], ["delta"], totals=False)
    scored = cum.where(F.col("_tm_kind") == 1).join(base, keys)
    mean_path = (F.col("_tm_base") + F.col("cum_delta")) / F.lit(float(trees))
    score = F.when(c_psi > 0, F.pow(F.lit(2.0), -mean_path / c_psi)).otherwise(F.lit(0.5))
    return scored.select(*keys, key, F.col("_tm_v").alias(value), score.alias("score"))


def isolation_outliers(
    split: DataFrame, keys: Sequence[str] = ("series_id",), value: str = "y", key: str = "obs_id",
    trees: int = 100, sample: int = 256, percentile: float = 0.995, seed: int = 7,
) -> DataFrame:
    """Current rows scored by a forest fitted on the baseline; outlier above the baseline's percentile."""
    keys = list(keys)
    vals = stored(split.where(F.col(value).isNotNull()).select(*keys, key, "period", F.col(value).cast("double").alias(value)))
    short, long = by_length(vals, keys)
    rows = _drawn(short, F.col("period") == BASELINE, keys, key, trees, sample, seed)
    scored = rows.groupBy(*keys).applyInPandas(
        _forest_scorer(keys, _forest_builder(seed, trees), value, trees, sample),
        T.StructType([*vals.schema.fields, T.StructField("score", T.DoubleType())]),
    )
    if long is not None:
        forest = fit_forest(long.where(F.col("period") == BASELINE), keys, value, key, trees, sample, seed)
        far = score_rows(long, forest, keys, value, key, trees).join(long.select(key, "period"), key)
        scored = scored.unionByName(far)
    scored = stored(scored)
    cut = exact_quantiles(scored.where(F.col("period") == BASELINE), keys, "score", {"threshold": percentile}).drop("k")
    cur = scored.where(F.col("period") == CURRENT).join(cut, keys, "left")
    return cur.select(*keys, key, value, "score", "threshold", (F.col("score") > F.col("threshold")).alias("outlier"))
