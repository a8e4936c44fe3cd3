"""The nearest earlier events of each place: an exact search over blocks of neighbouring points.

An event may only look back in time. The points are therefore kept in layers: the first holds all of them, each
further one about the earlier half of the one before. An event searches the smallest layer that holds all points
before its day, of which at least about half then count for it.

The points of a layer are sorted along a space-filling curve and cut into blocks of bounded size, so a crowded
place fills several blocks instead of one large cell. A catalogue of the blocks (their bounds, first days and
smallest id) is broadcast. Each event first looks into the block at its own place. That bounds the distance of its
last neighbour, and only blocks that can beat it are read in the second step. The number of distances per event
thus depends on the size of a block and not on that of the data. Blocks are joined to lists of events, never event
by event.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift.session import ensure_checkpoint_dir

EARTH_RADIUS_M = 6_371_000.0
LEAST_BLOCK = 512
#: Blocks grow beyond the least size once there would be more than this, which bounds the catalogue.
MOST_BLOCKS = 1 << 18
#: Distances computed at a time, which bounds a task's memory.
CELLS_AT_ONCE = 1 << 21
#: Events of one place that are compared with the whole catalogue by their common bounds.
EVENTS_AT_ONCE = 128
ANYWHERE = 1 << 40
_AXES = ["x", "y", "z"]


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    lat, lon = F.radians(lat), F.radians(lon)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def _spread_bits(value: Column) -> Column:
    """Put a zero between the bits of a whole number below 2^24."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask))
    return value


def curve_position(lat: Column, lon: Column) -> Column:
    """Position along a Z-order curve over the globe, in steps of about a metre."""
    steps = float((1 << 24) - 1)
    rows, columns = ((lat + 90.0) / 180.0 * steps).cast("long"), ((lon + 180.0) / 360.0 * steps).cast("long")
    return F.shiftleft(_spread_bits(rows), 1).bitwiseOR(_spread_bits(columns))


def metres(chord: np.ndarray) -> np.ndarray:
    """Great-circle distance in whole metres between points whose unit vectors are ``chord`` apart."""
    return np.rint(2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chord / 2, 1))).astype(np.int64)


def layer_ends(days: np.ndarray, counts: np.ndarray, least: int) -> list[int]:
    """The day that each layer's points lie before, latest first; ``days`` ascend and have ``counts`` points."""
    ends, before = np.append(days, days[-1] + 1), np.append(0, np.cumsum(counts))
    chosen = [len(days)]
    while before[chosen[-1]] > least:
        half = int(np.searchsorted(before, before[chosen[-1]] // 2, side="right")) - 1
        if not half:
            break
        chosen.append(half)
    return [int(ends[i]) for i in chosen]


@dataclass
class Catalogue:
    """All blocks, by layer and place; ``layers`` gives the blocks of each layer.

    ``ready`` is the day from whose morrow on a block has enough earlier points for any event.
    """

    block: np.ndarray
    start: np.ndarray
    least_id: np.ndarray
    least_day: np.ndarray
    ready: np.ndarray
    low: np.ndarray
    high: np.ndarray
    layers: dict[int, slice]

    def home(self, layer: int, curve: np.ndarray) -> np.ndarray:
        """The first block of the layer that reaches each position on the curve."""
        start = self.start[self.layers[layer]]
        place = np.searchsorted(start, curve)
        inside = start[np.minimum(place, len(start) - 1)] == curve
        return self.block[self.layers[layer]][np.where(inside, place, np.maximum(place - 1, 0))]

    def bound(self, own: slice, at: np.ndarray, day: np.ndarray) -> np.ndarray:
        """A distance within which each event surely has enough earlier points, from the bounds of the blocks alone."""
        out = np.full(len(at), ANYWHERE)
        step = max(CELLS_AT_ONCE // (own.stop - own.start), 1)
        for first in range(0, len(at), step):
            part = slice(first, first + step)
            gap = np.maximum(np.abs(at[part, None] - self.low[own]), np.abs(at[part, None] - self.high[own]))
            far = np.where(self.ready[own] < day[part, None], np.sqrt((gap**2).sum(axis=2)), np.inf).min(axis=1)
            out[part] = np.where(np.isfinite(far), metres(np.minimum(far + 1e-12, 2)), ANYWHERE)
        return out

    def within(self, own: slice, at: np.ndarray, day: np.ndarray, far: np.ndarray, far_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(event, block) wherever the block may hold a point nearer than ``far``, or as near with a smaller id."""
        events, blocks = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        by_reach = np.argsort(far, kind="stable")
        for first in range(0, len(at), EVENTS_AT_ONCE):
            some = by_reach[first:first + EVENTS_AT_ONCE]
            gap = np.maximum(np.maximum(self.low[own] - at[some].max(axis=0), at[some].min(axis=0) - self.high[own]), 0)
            near = own.start + np.flatnonzero(_least_metres(gap) <= far[some[-1]])
            gap = np.maximum(np.maximum(self.low[near] - at[some, None], at[some, None] - self.high[near]), 0)
            nearest, limit = _least_metres(gap), far[some, None]
            reads = (nearest < limit) | ((nearest == limit) & (self.least_id[near] <= far_id[some, None]))
            event, block = np.nonzero(reads & (self.least_day[near] < day[some, None]))
            events.append(some[event])
            blocks.append(self.block[near[block]])
        return np.concatenate(events), np.concatenate(blocks)


def _least_metres(gap: np.ndarray) -> np.ndarray:
    # A little less than the distance, so that rounding never hides a block.
    return metres(np.maximum(np.sqrt((gap**2).sum(axis=-1)) - 1e-12, 0))


def _tasks(df: DataFrame) -> int:
    """Partitions for steps that compute much on few bytes, which Spark would otherwise merge into one task."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _cut_into_blocks(points: DataFrame, size: int, k: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            layer, ids, day = (batch[c].to_numpy() for c in ("layer", "id", "day"))
            new = np.flatnonzero(np.diff(layer, prepend=-1))
            starts = np.concatenate([np.arange(a, b, size) for a, b in zip(new, np.append(new[1:], len(ids)), strict=True)] or [new])
            offsets = np.append(starts, len(ids)).astype(np.int32)
            own = np.repeat(np.arange(len(starts)), np.diff(offsets))
            # Points of a block are kept by id, so that of equal distances the smaller id comes first.
            order, by_day = np.lexsort((ids, own)), day[np.lexsort((day, own))]
            enough = np.diff(offsets) >= k
            columns = {"block": number + np.arange(len(starts)), "layer": layer[starts], "start": batch["curve"].to_numpy()[starts],
                       "least_id": ids[order][starts], "least_day": by_day[starts],
                       "ready": np.where(enough, by_day[np.where(enough, starts + k - 1, 0)], ANYWHERE)}
            for axis in _AXES:
                values = batch[axis].to_numpy()
                columns[f"low_{axis}"] = np.minimum.reduceat(values, starts)
                columns[f"high_{axis}"] = np.maximum.reduceat(values, starts)
            lists = {c: pa.ListArray.from_arrays(pa.array(offsets), batch[c].take(pa.array(order))) for c in ("id", "day", "value", *_AXES)}
            number += len(starts)
            yield pa.RecordBatch.from_pydict({**columns, **lists})

    bounds = ", ".join(f"low_{a} double, high_{a} double" for a in _AXES)
    lists = ", ".join(f"{c} array<double>" for c in ("value", *_AXES))
    return points.mapInArrow(
        cut, f"block long, layer long, start long, least_id long, least_day long, ready long, {bounds}, id array<long>, day array<long>, {lists}")


def _catalogue(blocks: DataFrame) -> Catalogue:
    columns = ["block", "start", "least_id", "least_day", "ready"]
    rows = blocks.select("layer", *columns, *[f"{b}_{a}" for b in ("low", "high") for a in _AXES]).toPandas().sort_values(["layer", "block"])
    layer = rows["layer"].to_numpy()
    cuts = np.append(np.flatnonzero(np.diff(layer, prepend=-1)), len(layer))
    return Catalogue(*[rows[c].to_numpy() for c in columns], *[rows[[f"{b}_{a}" for a in _AXES]].to_numpy() for b in ("low", "high")],
                     {int(layer[a]): slice(int(a), int(b)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)})


def _lists_by_block(block: np.ndarray, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """One row per block with the lists of what ``columns`` hold for it."""
    order = np.argsort(block, kind="stable")
    starts = np.flatnonzero(np.diff(block[order], prepend=-1))
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    return pa.RecordBatch.from_pydict({"block": block[order][starts], **{
        name: pa.ListArray.from_arrays(offsets, values.take(pa.array(order))) for name, values in columns.items()}})


def _closest(row: dict[str, np.ndarray], k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(event, point, metres) of the ``k`` nearest earlier points of a block for each event of its list, in that order.

    Events with a known distance in ``far`` look no farther.
    """
    size, n = len(row["id"]), min(k, len(row["id"]))
    step = max(CELLS_AT_ONCE // size, 1)
    for first in range(0, len(row["at_day"]), step):
        part = slice(first, first + step)
        gaps = sum((row[f"at_{a}"][part, None] - row[a]) ** 2 for a in _AXES)
        gaps[row["day"] >= row["at_day"][part, None]] = np.inf
        if "far" in row:
            limit = 2 * np.sin(np.minimum((row["far"][part] + 1) / (2 * EARTH_RADIUS_M), math.pi / 2))
        else:
            limit = np.sqrt(np.partition(gaps, n - 1, axis=1)[:, n - 1])
        # A metre more, as points within the same metre compete by id.
        event, point = np.nonzero((gaps <= ((limit + 1 / EARTH_RADIUS_M) ** 2)[:, None]) & (gaps < np.inf))
        far = metres(np.sqrt(gaps[event, point]))
        order = np.lexsort((point, far, event))
        event = event[order]
        best = np.arange(len(event)) - np.searchsorted(event, event) < k
        yield first + event[best], point[order][best], far[order][best]


def _row(batch: pa.RecordBatch, row: int, columns: list[str]) -> dict[str, np.ndarray]:
    return {c: batch[c][row].values.to_numpy() for c in columns}


def _visits(events: DataFrame, blocks: DataFrame, catalogue: Catalogue, k: int) -> DataFrame:
    """Which blocks each event must read: rows of a block with lists of events and of the distance that they look."""
    shared = events.sparkSession.sparkContext.broadcast(catalogue)
    kind = events.schema["event"].dataType.simpleString()
    at = [f"at_{a}" for a in _AXES]
    places = "at_day array<long>, " + ", ".join(f"{a} array<double>" for a in at)

    def go_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layer, curve = batch["layer"].to_numpy(), batch["curve"].to_numpy()
            home = np.empty(len(layer), np.int64)
            for number in np.unique(layer):
                home[layer == number] = shared.value.home(int(number), curve[layer == number])
            yield _lists_by_block(home, {"events": batch["event"], **{c: batch[c] for c in ("at_day", *at)}})

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = _row(batch, i, ["id", "day", *_AXES, "at_day", *at])
                day, place = row["at_day"], np.stack([row[a] for a in at], axis=1)
                far, far_id = np.full(len(day), -1), np.full(len(day), np.iinfo(np.int64).max)
                for event, point, distance in _closest(row, k):
                    last = np.flatnonzero(np.arange(len(event)) - np.searchsorted(event, event) == k - 1)
                    far[event[last]], far_id[event[last]] = distance[last], row["id"][point[last]]
                own = shared.value.layers[batch["layer"][i].as_py()]
                open_end = np.flatnonzero(far < 0)
                far[open_end] = shared.value.bound(own, place[open_end], day[open_end])
                event, block = shared.value.within(own, place, day, far, far_id)
                if len(event):
                    chosen = pa.array(event)
                    yield _lists_by_block(block, {
                        "events": batch["events"][i].values.take(chosen), **{c: pa.array(row[c][event]) for c in ("at_day", *at)},
                        "far": pa.array(far[event])})

    # Neighbouring events read the same blocks, so sorting them keeps the lists long and few.
    placed = events.repartitionByRange(_tasks(events), "layer", "curve").sortWithinPartitions("layer", "curve")
    home = placed.select("event", "layer", "curve", F.col("day").alias("at_day"), *[F.col(a).alias(f"at_{a}") for a in _AXES]).mapInArrow(
        go_home, f"block long, events array<{kind}>, {places}")
    return home.repartition(_tasks(events), "block").join(blocks.select("block", "layer", "id", "day", *_AXES), "block").mapInArrow(
        look_around, f"block long, events array<{kind}>, {places}, far array<long>")


def _nearest_in_blocks(visits: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest points of each event over the blocks that it reads."""
    kind = visits.schema["events"].dataType.elementType.simpleString()
    columns = ["id", "day", *_AXES, "at_day", *[f"at_{a}" for a in _AXES], "far"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, values, events = batch["id"][i].values, batch["value"][i].values, batch["events"][i].values
                for event, point, distance in _closest(_row(batch, i, columns), k):
                    starts = np.flatnonzero(np.diff(event, prepend=-1))
                    found = pa.StructArray.from_arrays([pa.array(distance), ids.take(pa.array(point)), values.take(pa.array(point))], ["metres", "id", "value"])
                    yield pa.RecordBatch.from_pydict({
                        "event": events.take(pa.array(event[starts])),
                        "found": pa.ListArray.from_arrays(pa.array(np.append(starts, len(event)), pa.int32()), found)})

    found = visits.repartition(_tasks(visits), "block").join(blocks.select("block", "id", "day", "value", *_AXES), "block").mapInArrow(
        measure, f"event {kind}, found array<struct<metres: long, id: long, value: double>>")
    # An event reads few blocks, each with at most k points, so the lists stay short.
    return found.groupBy("event").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("neighbours"))


def nearest_earlier(events: DataFrame, points: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` points nearest to each event among those with a strictly earlier date, wherever they lie.

    ``events`` has the columns event (any type, unique), date, latitude and longitude; ``points`` has id (a
    whole number, unique), date, latitude, longitude and value. Coordinates are in degrees. Returns event and
    neighbours, an array of (metres, id, value): by distance in whole metres, then by id. Events without
    any earlier point are left out, as are rows with a null date or coordinate.
    """
    needed = ["date", "latitude", "longitude"]
    events, points = events.dropna(subset=needed), points.dropna(subset=["id", *needed])
    # One row per day.
    per_day = sorted(points.groupBy(F.unix_date("date").alias("day")).agg(F.count("*").alias("n")).collect())
    if not per_day:
        return events.select("event", F.array(F.struct(F.lit(0).cast("long").alias("metres"), F.lit(0).cast("long").alias("id"),
                                                       F.lit(0.0).alias("value"))).alias("neighbours")).where("false")
    days, counts = np.array(per_day, dtype=np.int64).T
    ends = layer_ends(days, counts, LEAST_BLOCK)
    # Days after the last point see all points.
    day = F.least(F.unix_date("date"), F.lit(ends[0])).cast("long").alias("day")
    where = [*_unit_vector(F.col("latitude"), F.col("longitude")), curve_position(F.col("latitude"), F.col("longitude")).alias("curve")]
    ensure_checkpoint_dir(points.sparkSession)
    order = ["layer", "curve", "id"]
    holds = F.filter(F.array(*[F.struct(F.lit(i).cast("long").alias("layer"), F.lit(end).alias("end")) for i, end in enumerate(ends)]),
                     lambda layer: layer["end"] > F.col("day"))
    filed = points.select(F.col("id").cast("long").alias("id"), F.col("value").cast("double").alias("value"), day, *where).select("*", F.inline(holds))
    size = max(LEAST_BLOCK, 2 * int(counts.sum()) // MOST_BLOCKS)
    blocks = _cut_into_blocks(filed.repartitionByRange(*order).sortWithinPartitions(*order), size, k).checkpoint()
    # The smallest layer with all points before the event's day.
    layer = sum((F.when(F.col("day") <= end, 1).otherwise(0) for end in ends[1:]), F.lit(0)).cast("long").alias("layer")
    placed = events.select("event", day, *where).where(F.col("day") > int(days[0])).select("*", layer)
    return _nearest_in_blocks(_visits(placed, blocks, _catalogue(blocks), k), blocks, k)
