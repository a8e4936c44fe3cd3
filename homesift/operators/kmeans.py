"""k-means fitted with batched Lloyd rounds over weighted points, many fits per pass.

Rows that share a point are first merged into one weighted point (``groupBy`` with map-side
combine): same objective, same fit, and heavily repeated inputs such as room counts shrink to
a few hundred points. Neighbouring points are then cut into small blocks that know their bounds
and sums. Every start of every k being fitted is advanced together by Spark jobs over the cached
blocks. A block that keeps its nearest centre however the centres move within some reach is added as a
whole; only the points along the borders between clusters are gathered, a bounded number per fit.
They and the sums are all that Lloyd rounds need until a centre leaves that reach, so one job advances each fit by many
rounds, and each of them assigns every point exactly. Blocks a little farther from a border go along as single
means, on which a fit may run ahead; it only ends after a round that was exact. The centre values travel with the
task closure, so no code is regenerated between jobs.

Starts are sought on a weighted summary of bounded size, drawn by seeded hashes of the points so
that it does not depend on partitioning. k-means++ starts are improved there by moving single
centres, settle on the means of neighbouring points, and are then fitted to all points until no
centre moves, so each centroid is the mean of the points nearest it. Only the summary, a bounded
number of means, centres and per-cluster sums reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Points in the summary on which starts are sought. The fit itself always reads every point.
SUMMARY_POINTS = 1000
#: Moves of one or two centres elsewhere that each start tries on the summary.
SWAPS = 200
#: Neighbouring points that are assigned together where one centre is nearest to all of them.
BLOCK = 64
#: Points, or means of neighbouring points, on which starts settle before all points are read.
FINE_POINTS = 30_000
#: Points along the borders between clusters that are gathered for one fit, unless the borders alone tear more.
BORDER_POINTS = 100_000
#: Rows for which a k-means job gets one more task, beyond one for each core.
TASK_ROWS = 250_000
#: Powers of two by which distances to a border are counted, from 2^-60 on.
LEVELS = 80


@dataclass
class KMeansFit:
    features: list[str]
    centers: list[list[float]]
    cost: float


def _tasks(df: DataFrame) -> int:
    """Tasks for the passes over the points of ``df``. Every pass pays for each task, however few points it holds."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / TASK_ROWS))


def weighted_points(df: DataFrame, features: Sequence[str], seed: int = 77) -> DataFrame:
    """Distinct complete points with their row counts as ``__w`` and a seeded hash ``__h``."""
    cols = [F.col(c).cast("double").alias(c) for c in features]
    complete = df.select(*cols).dropna()
    points = complete.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("__w"))
    return points.withColumn("__h", F.xxhash64(F.lit(seed), *[F.col(c) for c in features]))


def nearest(features: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """0-based index of the nearest center (the first one on ties); null if a feature is null.

    Distances are taken for whole batches of rows. As SQL expressions, several segmentations in one projection make
    a method that is too long for the JVM to compile.
    """
    places = np.array(centers, dtype=float)

    @F.pandas_udf("int")
    def place(*values: pd.Series) -> pd.Series:
        return pd.Series(sq_dist(np.column_stack(values), places).argmin(axis=1).astype("int32"))

    complete = None
    for c in features:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    return F.when(complete, place(*[F.col(c).cast("double") for c in features]))


def sq_dist(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    # Feature by feature: several times as fast as one sum over a short last axis.
    out = np.zeros((len(x), len(centers)))
    for j in range(x.shape[1]):
        out += (x[:, j, None] - centers[None, :, j]) ** 2
    return out


def _assign(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point, the first one on ties, and its squared distance.

    Same values as from ``sq_dist``. Centre by centre over stretches that stay in the processor's cache,
    which is several times as fast for many points.
    """
    found, least = np.zeros(len(x), dtype=np.int64), np.empty(len(x))
    for start in range(0, len(x), 8192):
        part = slice(start, start + 8192)
        columns = np.ascontiguousarray(x[part].T)
        for i, center in enumerate(centers):
            d = (columns[0] - center[0]) ** 2
            for column, v in zip(columns[1:], center[1:], strict=True):
                d += (column - v) ** 2
            if i == 0:
                least[part] = d
            else:
                found[part][d < least[part]] = i
                np.minimum(least[part], d, out=least[part])
    return found, least


def _sum_schema(features: Sequence[str]) -> str:
    sums = [f"s{i} double" for i in range(len(features))]
    return ", ".join(["fid int, c int, w double, cost double, far double", *sums, *[f"p{i} double" for i in range(len(features))]])


def _smallest(df: DataFrame, key: str, n: int) -> pd.DataFrame:
    """The rows with the ``n`` smallest values of a positive key, and few others.

    Rows are counted by the key's magnitude first, so that what is gathered does not grow with the number of tasks, as it
    does where each task sends its own ``n`` smallest.
    """
    level = F.floor(F.log2(F.greatest(F.col(key), F.lit(1e-300))) * F.lit(8))
    counts = sorted((r.level, r["count"]) for r in df.groupBy(level.alias("level")).count().collect())
    reached = np.cumsum([count for _, count in counts])
    last = counts[min(int(np.searchsorted(reached, n)), len(counts) - 1)][0]
    return df.where(level <= F.lit(last)).toPandas()


def summarise(points: DataFrame, features: list[str], size: int = SUMMARY_POINTS) -> tuple[np.ndarray, np.ndarray]:
    """At most ``size`` weighted points that stand for all of them when starts are sought.

    Points are drawn without replacement, half by their rows and half by their squared distance
    from the mean, so that far groups are kept. Weights are divided by the chance of being drawn.
    """
    w = F.col("__w")
    row = points.agg(
        F.sum(w).alias("w"),
        *[F.sum(w * F.col(c)).alias(f"s{i}") for i, c in enumerate(features)],
        *[F.sum(w * F.col(c) * F.col(c)).alias(f"q{i}") for i, c in enumerate(features)],
    ).first()
    if row.w is None:
        raise ValueError(f"no row has all of {features}")
    mean = [row[f"s{i}"] / row.w for i in range(len(features))]
    spread = sum(max(row[f"q{i}"] - row.w * m * m, 0.0) for i, m in enumerate(mean))
    share = w / F.lit(row.w)
    if spread > 0:
        far = sum(((F.col(c) - F.lit(m)) * (F.col(c) - F.lit(m)) for c, m in zip(features, mean)), F.lit(0.0))
        share = (share + w * far / F.lit(spread)) / 2
    u = F.shiftrightunsigned("__h", 11).cast("double") * F.lit(2.0 ** -53) + F.lit(2.0 ** -54)
    keyed = points.select(*features, "__w", share.alias("__share"), (-F.log(u) / share).alias("__key"))
    drawn = _smallest(keyed, "__key", size + 1).sort_values(["__key", *features]).head(size + 1)
    # The first key left out is the bar that the others passed; with every point drawn there is none.
    bar = float(drawn["__key"].iloc[size]) if len(drawn) > size else math.inf
    drawn = drawn.head(size)
    chance = -np.expm1(-drawn["__share"].to_numpy(dtype=float) * bar)
    return drawn[features].to_numpy(dtype=float), drawn["__w"].to_numpy(dtype=float) / chance


def _spread_start(x: np.ndarray, w: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ centres; each is the best of several draws by the cost that it leaves."""
    first = rng.choice(len(x), p=w / w.sum())
    centers, nearest_sq = [x[first]], ((x - x[first]) ** 2).sum(axis=1)
    while len(centers) < k:
        cost = w * nearest_sq
        if cost.sum() <= 0:
            # Fewer distinct points than k: repeat a centre; the extra cluster stays empty.
            centers.append(centers[0])
            continue
        draws = rng.choice(len(x), size=2 + int(math.log(k)), p=cost / cost.sum())
        left = np.minimum(nearest_sq, sq_dist(x[draws], x))
        best = int((left @ w).argmin())
        centers.append(x[draws[best]])
        nearest_sq = left[best]
    return np.array(centers)


def _settle(x: np.ndarray, w: np.ndarray, centers: np.ndarray, max_iter: int) -> tuple[float, np.ndarray]:
    """Lloyd rounds on the summary; the cost and the centres."""
    wx, last = w[:, None] * x, None
    for _ in range(max_iter):
        member = _assign(x, centers)[0]
        if last is not None and (member == last).all():
            break
        last = member
        mass = np.bincount(member, weights=w, minlength=len(centers))
        sums = np.stack([np.bincount(member, weights=wx[:, j], minlength=len(centers)) for j in range(x.shape[1])], axis=1)
        centers = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1e-300)[:, None], centers)
    return float(_assign(x, centers)[1] @ w), centers


def _improve(x: np.ndarray, w: np.ndarray, centers: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Leave poor optima: move one or two centres to points drawn by their cost, and keep what is cheaper."""
    cost, centers = _settle(x, w, centers, 100)
    for swap in range(SWAPS):
        other = centers.copy()
        for _ in range(1 + swap % 2):
            weight = w * sq_dist(x, other).min(axis=1)
            if weight.sum() <= 0:
                break
            other[rng.integers(len(centers))] = x[rng.choice(len(x), p=weight / weight.sum())]
        less, other = _settle(x, w, other, 20)
        if less < cost:
            cost, centers = less, other
    return _settle(x, w, centers, 100)[1]


def _same_centers(centers: list[list[float]]) -> tuple:
    return tuple(sorted(tuple(float(f"{v:.9g}") for v in c) for c in centers))


def _search_starts(spark, summaries: Sequence[tuple[np.ndarray, np.ndarray]], wanted: Sequence[tuple[int, int]], seed: int,
                   fine: tuple[np.ndarray, np.ndarray] | None = None, max_iter: int = 300) -> list[tuple[int, list]]:
    """``(place in wanted, centres)`` of starts improved on their summary, by one task per start.

    ``wanted`` holds (summary, k) per start. With ``fine``, a closer picture of the points, each start then
    settles on that, which leaves few rounds over all points. Starts that came out at the same centres would give the same
    fit, so each distinct one is kept once.
    """
    shared = spark.sparkContext.broadcast(fine)

    def search(batches):
        for pdf in batches:
            found = []
            for fid in pdf["id"]:
                (x, w), rng = summaries[wanted[fid][0]], np.random.default_rng([seed, fid])
                centers = _improve(x, w, _spread_start(x, w, wanted[fid][1], rng), rng)
                found.append((_settle(*shared.value, centers, max_iter)[1] if shared.value else centers).tolist())
            yield pd.DataFrame({"fid": pdf["id"], "centers": found})

    rows = spark.range(0, len(wanted), 1, len(wanted)).mapInPandas(search, "fid long, centers array<array<double>>").collect()
    distinct = {}
    for r in sorted(rows, key=lambda r: r.fid):
        centers = [list(c) for c in r.centers]
        same = (wanted[r.fid], _same_centers(centers))
        distinct.setdefault(same, (r.fid, centers))
    return list(distinct.values())


@dataclass(frozen=True)
class View:
    """The rows of shared points that a fit sees, those with ``__from`` below ``until``, and their min-max scaling."""

    until: int
    low: tuple[float, ...]
    divisor: tuple[float, ...]


def _curve(features: Sequence[str], low: Sequence[float], high: Sequence[float]) -> Column:
    """Position along a Z-order curve over the ranges of up to three features; of further ones the first three count."""
    used = list(zip(features, low, high, strict=True))[:3]
    steps = [((F.col(c) - F.lit(a)) / F.lit((b - a) or 1.0) * F.lit(float((1 << 20) - 1))).cast("long") for c, a, b in used]
    out = F.lit(0).cast("long")
    for bit in range(20):
        for j, step in enumerate(steps):
            out = out + F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), bit * len(steps) + j)
    return out


def _blocks(points: DataFrame, features: list[str], tasks: int | None = None) -> DataFrame:
    """The weighted points in blocks of neighbours, each with its bounds, weight, mean and squared deviations."""
    dims = range(len(features))
    ends = points.agg(*[f(c) for c in features for f in (F.min, F.max)]).first()
    period = F.col("__from").cast("long") if "__from" in points.columns else F.lit(0).cast("long")
    placed = points.select(*[F.col(c).alias(f"x{j}") for j, c in enumerate(features)], F.col("__w").alias("w"), period.alias("period"),
                           _curve(features, [v or 0.0 for v in ends[::2]], [v or 0.0 for v in ends[1::2]]).alias("curve"))

    def cut(batches):
        for batch in batches:
            period, w = batch["period"].to_numpy(), batch["w"].to_numpy()
            new = np.flatnonzero(np.diff(period, prepend=period[:1] - 1))
            starts = np.concatenate([np.arange(i, j, BLOCK) for i, j in zip(new, np.append(new[1:], len(w)), strict=True)] or [new])
            offsets = pa.array(np.append(starts, len(w)), pa.int32())
            sizes, mass = np.diff(np.append(starts, len(w))), np.add.reduceat(w, starts)
            out = {"period": period[starts], "mass": mass, "w": pa.ListArray.from_arrays(offsets, batch["w"])}
            for j in dims:
                x = batch[f"x{j}"].to_numpy()
                mean = np.add.reduceat(w * x, starts) / mass
                out |= {f"x{j}": pa.ListArray.from_arrays(offsets, batch[f"x{j}"]), f"low{j}": np.minimum.reduceat(x, starts),
                        f"high{j}": np.maximum.reduceat(x, starts), f"mean{j}": mean,
                        f"spread{j}": np.add.reduceat(w * (x - np.repeat(mean, sizes)) ** 2, starts)}
            yield pa.RecordBatch.from_pydict(out)

    columns = ", ".join(f"x{j} array<double>, low{j} double, high{j} double, mean{j} double, spread{j} double" for j in dims)
    order = ["period", "curve"]
    return placed.repartitionByRange(*([tasks] if tasks else []), *order).sortWithinPartitions(*order).mapInArrow(
        cut, f"period long, mass double, w array<double>, {columns}")


def _means(points: DataFrame, blocks: DataFrame, features: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All points if they are few, else weighted means of neighbouring ones, about ``FINE_POINTS`` at most."""
    n = points.count()
    if n <= FINE_POINTS:
        rows = points.select(*[F.col(c).alias(f"x{j}") for j, c in enumerate(features)], F.col("__w").alias("w"))
    else:
        # Ids run on within a partition, so blocks that share a number lie side by side.
        group = F.floor(F.monotonically_increasing_id() / math.ceil(n / BLOCK / FINE_POINTS)).alias("group")
        means = [(F.sum(F.col("mass") * F.col(f"mean{j}")) / F.sum("mass")).alias(f"x{j}") for j in range(len(features))]
        rows = blocks.select(group, "mass", *[f"mean{j}" for j in range(len(features))]).groupBy("group").agg(*means, F.sum("mass").alias("w")).drop("group")
    found = rows.toPandas()
    found = found.sort_values(list(found.columns))
    return found.drop(columns="w").to_numpy(dtype=float), found["w"].to_numpy(dtype=float)


def _slack(low: np.ndarray, high: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per block the centre nearest to its middle, and how far all centres may move while it stays nearest to every place in it.

    The distance is 0 or less where another centre is nearer to some place within the bounds.
    """
    first = sq_dist((low + high) / 2, centers).argmin(axis=1)
    most, size, far = (np.zeros((len(low), len(centers))) for _ in range(3))
    for j in range(low.shape[1]):
        own, other = centers[first, j][:, None], centers[None, :, j]
        # How much farther the nearest centre is than another one, at the corner that favours the other most.
        corner = np.where(other > own, high[:, j, None], low[:, j, None])
        most += (other - own) * (2 * corner - own - other)
        size += corner**2 + own**2 + other**2
        far += np.maximum(np.abs(low[:, j, None] - other), np.abs(high[:, j, None] - other)) ** 2
    far = np.sqrt(far)
    # Squared distances differ by at least this much, less their rounding error; divided by the distances' sum it is their difference.
    room = (-most - 1e-12 * size) / np.maximum(2 * (far + far[np.arange(len(low)), first][:, None]), 1e-300)
    room[np.arange(len(low)), first] = np.inf
    return first, room.min(axis=1)


def _whole(low: np.ndarray, high: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Per block the one centre that is nearest to every place within its bounds, or -1."""
    first, slack = _slack(low, high, centers)
    return np.where(slack > 0, first, -1)


class _Batch:
    """The blocks of one Arrow batch as arrays, seen by one fit after another."""

    def __init__(self, batch: pa.RecordBatch, dims: int):
        columns_of = lambda name: np.stack([batch[f"{name}{j}"].to_numpy() for j in range(dims)], axis=1)
        self.low, self.high, self.mean, self.spread = (columns_of(name) for name in ("low", "high", "mean", "spread"))
        self.mass, self.period = batch["mass"].to_numpy(), batch["period"].to_numpy()
        self.sizes = batch["w"].value_lengths().to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.points = np.stack([batch[f"x{j}"].flatten().to_numpy() for j in range(dims)], axis=1)
        self.weights = batch["w"].flatten().to_numpy()

    def points_of(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The points of the chosen blocks and their weights."""
        sizes = self.sizes[chosen]
        ends = np.cumsum(sizes)
        place = np.arange(sizes.sum()) + np.repeat(self.starts[chosen] - (ends - sizes), sizes)
        return self.points[place], self.weights[place]


def _sums(c: np.ndarray, w: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Weight and weighted coordinate sums per cluster."""
    return np.bincount(c, weights=w, minlength=k), np.stack([np.bincount(c, weights=w * x[:, j], minlength=k) for j in range(x.shape[1])], axis=1)


def _round_sums(blocks: DataFrame, features: list[str], centers: dict[int, list[list[float]]], views: dict[int, View] | None = None,
                farthest: bool = False) -> list:
    """Per-(fit, cluster) weight, coordinate sums and the fit's cost, in one job; with ``farthest`` also its farthest point.

    A block that lies wholly nearest to one centre counts by its sums; only the points of the others are
    compared with the centres. Each task folds all of its batches into one partial row per (fit, cluster),
    and a grouped aggregation combines them. With ``views``, each fit sees its own part and scale of the points.
    """
    arrays = {fid: np.array(c, dtype=float) for fid, c in centers.items()}
    dims = len(features)
    columns = ["fid", "c", "w", "cost", "far", *[f"s{j}" for j in range(dims)], *[f"p{j}" for j in range(dims)]]

    def partial(batches):
        acc = {fid: (np.zeros(len(cur)), np.zeros((len(cur), dims)), 0.0, (-1.0, [0.0] * dims)) for fid, cur in arrays.items()}
        for batch in batches:
            b = _Batch(batch, dims)
            for fid, cur in arrays.items():
                view = views[fid] if views else View(0, (0.0,) * dims, (1.0,) * dims)
                seen = b.period < view.until if views else np.full(len(b.mass), True)
                shift, by = np.array(view.low), np.array(view.divisor)
                home = np.full(len(b.mass), -1) if farthest else _whole((b.low - shift) / by, (b.high - shift) / by, cur)
                wsum, sums, cost, far = acc[fid]

                whole = np.flatnonzero(seen & (home >= 0))
                c, w, x = home[whole], b.mass[whole], (b.mean[whole] - shift) / by
                cost += float((b.spread[whole] / by**2).sum() + (w * ((x - cur[c]) ** 2).sum(axis=1)).sum())
                more, further = _sums(c, w, x, len(cur))
                wsum, sums = wsum + more, sums + further

                torn = np.flatnonzero(seen & (home < 0))
                if len(torn):
                    x, w = b.points_of(torn)
                    x = (x - shift) / by
                    d = sq_dist(x, cur)
                    c, least = d.argmin(axis=1), d.min(axis=1)
                    cost += float((least * w).sum())
                    more, further = _sums(c, w, x, len(cur))
                    wsum, sums = wsum + more, sums + further
                    i = int(least.argmax())
                    far = max(far, (float(least[i]), x[i].tolist()))
                acc[fid] = (wsum, sums, cost, far)
        out = []
        for fid, (wsum, sums, cost, (dist, point)) in acc.items():
            for c in range(len(wsum)):
                out.append((fid, c, float(wsum[c]), cost if c == 0 else 0.0, dist, *sums[c].tolist(), *point))
        yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=columns).astype({"fid": "int32", "c": "int32"}), preserve_index=False)

    partials = blocks.mapInArrow(partial, _sum_schema(features))
    return (
        partials.groupBy("fid", "c")
        .agg(
            F.sum("w").alias("w"), F.sum("cost").alias("cost"),
            F.max(F.struct("far", *[f"p{j}" for j in range(dims)])).alias("farthest"),
            *[F.sum(f"s{j}").alias(f"s{j}") for j in range(dims)],
        )
        .collect()
    )


def _settle_borders(parts: pd.DataFrame, start: np.ndarray, reach: float, wide: float, moves: int, tol: float) -> tuple:
    """Lloyd rounds of one fit on the sums of its whole blocks and the points along its borders.

    They are exact while no centre is farther than ``reach`` from ``start``, and close to it up to ``wide``. Gives the centres,
    the cost (if the fit is done), the exact moves made, whether the fit is done (settled exactly, or no move
    left), whether a cluster is empty, and the next values of ``reach`` and ``wide``.
    """
    k, dims = start.shape
    mass, shift = np.sum(list(parts["mass"]), axis=0), np.sum(list(parts["shift"]), axis=0).reshape(k, dims)
    x, w = np.concatenate(list(parts["x"])).reshape(-1, dims), np.concatenate(list(parts["w"]))
    near = np.cumsum(np.sum(list(parts["near"]), axis=0))
    further = []
    for most in (max(BORDER_POINTS, 2 * near[0]), max(BORDER_POINTS * BLOCK, 2 * near[0])):
        level = int(np.searchsorted(near, most, side="right")) - 1
        further.append(math.inf if level == LEVELS - 1 else 2.0 ** (level - 60) if level else 0.0)
    cur, made = start, 0
    while True:
        c, least = _assign(x, cur)
        near_mass, sums = _sums(c, w, x, k)
        total = mass + near_mass
        moved = cur - start
        gone = np.sqrt((moved**2).sum(axis=1)).max()
        exact = gone == 0 or gone < reach
        cost = float(parts["cost"].sum() - 2 * (moved * shift).sum() + (mass * (moved**2).sum(axis=1)).sum() + least @ w)
        if exact and made == moves:
            return cur, cost, made, True, False, *further
        if (total <= 0).any():
            return cur, cost, made, False, exact, *further
        new = start + (shift + sums - near_mass[:, None] * start) / total[:, None]
        if np.abs(new - cur).max() <= (tol if exact else 100 * tol) * (np.abs(new).max() or 1.0):
            # Assignments are stable: if exact, the cost just measured belongs to these centres.
            return cur, cost, made, exact, False, *further
        cur, made = new, made + exact
        if not np.sqrt(((cur - start) ** 2).sum(axis=1)).max() < max(reach, wide):
            return cur, cost, made, False, False, *further


def _advance(blocks: DataFrame, features: list[str], centers: dict[int, list[list[float]]], reach: dict[int, tuple[float, float]], moves: dict[int, int],
             tol: float, views: dict[int, View] | None = None) -> list:
    """Each fit after as many Lloyd rounds as its centres stay within their two reaches, one at least, in one job.

    Each task sends one row per fit: the sums of the blocks that keep their centre within the wider reach, the means
    of those that keep it within the closer one, and the points of the others.
    The rounds of a fit then run in one task, on its border points alone.
    """
    arrays = {fid: np.array(c, dtype=float) for fid, c in centers.items()}
    dims = len(features)

    def gather(batches):
        acc = {fid: [np.zeros(len(cur)), np.zeros(cur.shape), 0.0, np.zeros(LEVELS), [], []] for fid, cur in arrays.items()}
        for batch in batches:
            b = _Batch(batch, dims)
            for fid, cur in arrays.items():
                view = views[fid] if views else View(0, (0.0,) * dims, (1.0,) * dims)
                seen = b.period < view.until if views else np.full(len(b.mass), True)
                low, by = np.array(view.low), np.array(view.divisor)
                home, slack = _slack((b.low - low) / by, (b.high - low) / by, cur)
                part = acc[fid]
                level = np.where(slack > 0, np.clip(np.frexp(slack)[1] + 60, 1, LEVELS - 1), 0)
                level[np.isinf(slack)] = LEVELS - 1
                part[3] += np.bincount(level[seen], weights=b.sizes[seen], minlength=LEVELS)
                close, wide = reach[fid]
                whole = np.flatnonzero(seen & (slack > max(close, wide)))
                single = np.flatnonzero(seen & (slack > close) & (slack <= wide))
                torn = np.flatnonzero(seen & (slack <= close))
                c, w = home[whole], b.mass[whole]
                off = (b.mean[whole] - low) / by - cur[c]
                mass, shift = _sums(c, w, off, len(cur))
                part[0] += mass
                part[1] += shift
                part[2] += float((b.spread[np.concatenate([whole, single])] / by**2).sum() + (w * (off**2).sum(axis=1)).sum())
                for x, w in (b.points_of(torn), (b.mean[single], b.mass[single])):
                    part[4].append(((x - low) / by).ravel())
                    part[5].append(w)
        for fid, (mass, shift, cost, near, x, w) in acc.items():
            yield pa.RecordBatch.from_pydict({
                "fid": pa.array([fid], pa.int32()), "mass": [mass], "shift": [shift.ravel()], "cost": [cost], "near": [near],
                "x": [np.concatenate([*x, []])], "w": [np.concatenate([*w, []])]})

    def settle(parts: pd.DataFrame) -> pd.DataFrame:
        fid = int(parts["fid"].iloc[0])
        found, *rest = _settle_borders(parts, arrays[fid], *reach[fid], moves[fid], tol)
        return pd.DataFrame([(fid, found.tolist(), *rest)], columns=["fid", "centers", "cost", "moves", "done", "emptied", "reach", "wide"])

    doubles = ", ".join(f"{name} array<double>" for name in ("near", "x", "w"))
    parts = blocks.mapInArrow(gather, f"fid int, mass array<double>, shift array<double>, cost double, {doubles}")
    # A fixed number of partitions, several per fit, so that few fits share a task.
    return parts.repartition(4 * len(centers), "fid").groupBy("fid").applyInPandas(
        settle, "fid int, centers array<array<double>>, cost double, moves int, done boolean, emptied boolean, reach double, wide double").collect()


def _lloyd(points: DataFrame, features: list[str], centers: dict[int, list[list[float]]], max_iter: int, tol: float,
           views: dict[int, View] | None = None, tasks: int | None = None):
    """Lloyd rounds until no centre of any fit moves; returns centres and each fit's cost.

    A cluster that lost all members takes the point farthest from its centre, one cluster a round. Fits that
    arrive at the same centres go on as one, so the result may hold fewer fits than ``centers``.
    """
    blocks = _blocks(points, features, tasks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _rounds(blocks, features, dict(centers), max_iter, tol, views)
    finally:
        blocks.unpersist()


def _rounds(blocks: DataFrame, features: list[str], centers: dict[int, list[list[float]]], max_iter: int, tol: float,
            views: dict[int, View] | None):
    """The rounds of ``_lloyd`` over points already cut into blocks."""
    active = set(centers)
    costs: dict[int, float] = {}
    left, reach = dict.fromkeys(centers, max_iter), dict.fromkeys(centers, (0.0, 0.0))
    while active:
        emptied = set()
        for r in _advance(blocks, features, {fid: centers[fid] for fid in active}, reach, left, tol, views):
            centers[r.fid], costs[r.fid], reach[r.fid] = [list(c) for c in r.centers], r.cost, (r.reach, r.wide)
            left[r.fid] -= r.moves
            if r.done:
                active.discard(r.fid)
            if r.emptied:
                emptied.add(r.fid)
        if emptied:
            rows = _round_sums(blocks, features, {fid: centers[fid] for fid in emptied}, views, farthest=True)
            for fid in emptied:
                own = sorted((r for r in rows if r.fid == fid), key=lambda r: r.c)
                if own[0].farthest.far <= 0:
                    # Every point is a centre already; the extra clusters stay empty.
                    active.discard(fid)
                    continue
                empty = next(r.c for r in own if r.w <= 0)
                centers[fid] = [[r[f"s{j}"] / r.w for j in range(len(features))] if r.w > 0 else old
                                for r, old in zip(own, centers[fid], strict=True)]
                centers[fid][empty] = list(own[0].farthest[1:])
                left[fid] -= 1
                reach[fid] = 0.0, 0.0
        kept = set()
        for fid in sorted(centers, key=lambda fid: (fid in active, fid)):
            same = (views[fid] if views else None, _same_centers(centers[fid]))
            if same in kept:
                active.discard(fid)
                del centers[fid]
            kept.add(same)
    return centers, costs


def fit_kmeans_many(
    df: DataFrame,
    features: Sequence[str],
    ks: Sequence[int],
    starts: int = 10,
    max_iter: int = 300,
    seed: int = 77,
    tol: float = 1e-9,
) -> dict[int, KMeansFit]:
    """Best of ``starts`` k-means fits for each k, all fitted in the same passes.

    The best start is the one with the lowest within-cluster sum of squares of the rows.
    """
    features = list(features)
    tasks = _tasks(df)
    points = weighted_points(df, features, seed).coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wanted = [(0, k) for k in ks for _ in range(starts)]
        summary = summarise(points, features)
        blocks = _blocks(points, features, tasks).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            centers = dict(_search_starts(points.sparkSession, [summary], wanted, seed, _means(points, blocks, features), max_iter))
            centers, costs = _rounds(blocks, features, centers, max_iter, tol, None)
        finally:
            blocks.unpersist()
        return _cheapest(features, {fid: wanted[fid][1] for fid in centers}, centers, costs)
    finally:
        points.unpersist()


def _cheapest(features: list[str], purpose: dict, centers: dict, costs: dict) -> dict:
    """The fit with the lowest cost for each value of ``purpose``."""
    best = {}
    for fid, key in purpose.items():
        if key not in best or costs[fid] < best[key].cost:
            best[key] = KMeansFit(features, centers[fid], costs[fid])
    return best


def fit_kmeans_until(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    period: str,
    views: Sequence[View],
    starts: int = 10,
    max_iter: int = 300,
    seed: int = 77,
    tol: float = 1e-9,
) -> dict[int, KMeansFit]:
    """One fit per view, each to the rows whose ``period`` (a whole number) is below its ``until``.

    All fits advance together over one table of points with their weight per period, so a history
    that grows month by month is grouped once, not once per month. Centres are in scaled units. Rows of
    later periods have no influence on a fit, not even on its random draws.
    """
    features = list(features)
    tasks = _tasks(df)
    points = weighted_points(df.withColumn("__from", F.col(period)), [*features, "__from"], seed).coalesce(tasks).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        def summary(view: View) -> tuple[np.ndarray, np.ndarray]:
            scaled = {c: (F.col(c) - F.lit(low)) / F.lit(by) for c, low, by in zip(features, view.low, view.divisor)}
            return summarise(points.where(F.col("__from") < view.until).withColumns(scaled), features)

        with ThreadPoolExecutor(max_workers=4) as pool:
            summaries = list(pool.map(summary, views))
        wanted = [(i, k) for i in range(len(views)) for _ in range(starts)]
        centers = dict(_search_starts(points.sparkSession, summaries, wanted, seed))
        centers, costs = _lloyd(points, features, centers, max_iter, tol, {fid: views[wanted[fid][0]] for fid in centers}, tasks)
        return _cheapest(features, {fid: views[wanted[fid][0]].until for fid in centers}, centers, costs)
    finally:
        points.unpersist()


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int, starts: int = 10, max_iter: int = 300, seed: int = 77) -> KMeansFit:
    """Best of ``starts`` k-means fits with ``k`` clusters."""
    return fit_kmeans_many(df, features, [k], starts, max_iter, seed)[k]


def order_centers(centers: list[list[float]], key) -> list[int]:
    """Center indices sorted by ``key(center)``."""
    return sorted(range(len(centers)), key=lambda i: key(centers[i]))


def label_expr(fit: KMeansFit, names_by_center: Sequence[str]) -> Column:
    """The name of the nearest center, or null where an input is null."""
    return F.get(F.array(*[F.lit(n) for n in names_by_center]), nearest(fit.features, fit.centers))


def size_names(fit: KMeansFit, names: Sequence[str]) -> list[str]:
    """Names by ascending centroid coordinate sum: names[0] for the smallest sum."""
    order = order_centers(fit.centers, lambda c: (sum(c), c))
    out = [""] * len(fit.centers)
    for rank, index in enumerate(order):
        out[index] = names[rank]
    return out


def compass_names(fit: KMeansFit, lat: str = "latitude", lon: str = "longitude") -> list[str]:
    """'north' for the highest latitude; the rest 'west', 'central', 'east' by longitude."""
    li, oi = fit.features.index(lat), fit.features.index(lon)
    north = max(range(len(fit.centers)), key=lambda i: (fit.centers[i][li], -i))
    rest = sorted((i for i in range(len(fit.centers)) if i != north), key=lambda i: fit.centers[i][oi])
    labels = ["west", "central", "east"] if len(rest) == 3 else [str(j) for j in range(len(rest))]
    out = [""] * len(fit.centers)
    out[north] = "north"
    for name, index in zip(labels, rest):
        out[index] = name
    return out


def numbered_by_position(fit: KMeansFit) -> list[int]:
    """Cluster numbers 0..k-1 by ascending centroid on the first feature, then the next."""
    order = order_centers(fit.centers, lambda c: tuple(c))
    out = [0] * len(fit.centers)
    for rank, index in enumerate(order):
        out[index] = rank
    return out


def cluster_number_expr(fit: KMeansFit) -> Column:
    return F.get(F.array(*[F.lit(n) for n in numbered_by_position(fit)]), nearest(fit.features, fit.centers))
