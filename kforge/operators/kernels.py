"""NumPy kernels that run inside Spark tasks on Arrow batches of points.

A *model* maps ``set_id`` to the runs fitted on that set; each run carries a
K x D matrix of current centroids and, after the first iteration, the matrix
of the previous iteration.  Distances are accumulated one dimension at a time
from 0.0 as ``(x - c) * (x - c)``, the same operations in the same order as
the SQL expressions of :mod:`kforge.functions.vectors`, so both give
bit-identical distances; ``argmin`` picks the first minimum, so exact ties go
to the lowest cluster id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass
class RunModel:
    run_id: int
    centroids: np.ndarray
    previous: np.ndarray | None = None
    sizes: np.ndarray | None = None
    values: np.ndarray | None = None
    changes_only: bool = False

    def centres(self) -> tuple:
        """Equal for two runs of a set exactly when both label every point alike, now and before."""
        return self.centroids.tobytes(), None if self.previous is None else self.previous.tobytes()


def squared_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """(n, K) squared distances from the rows of ``x`` (n, D) to the rows of ``c`` (K, D)."""
    n, k = x.shape[0], c.shape[0]
    d = np.zeros((n, k), dtype=np.float64)
    with np.errstate(over="ignore", invalid="ignore"):
        for j in range(x.shape[1]):
            diff = x[:, j : j + 1] - c[None, :, j]
            d += diff * diff
    return d


def nearest(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d = squared_distances(x, c)
    lab = np.argmin(d, axis=1) if d.shape[1] else np.zeros(d.shape[0], dtype=np.int64)
    return lab, d


#: Rows whose distances are estimated together, so that they stay in the processor's cache.
BLOCK = 2048
#: Below this many rows, exact distances take less time than setting up estimates.
FEW = 500


def nearest_labels(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The labels of :func:`nearest`, found by matrix products in single precision.

    A product estimates the squared distances of a row up to a constant.  Where several centroids
    lie within the rounding errors of the least estimate, :func:`nearest` decides.  Each centroid has
    its own error, and coordinates count from the median centroid: a centroid that far-off points
    drew away makes no other estimate less certain.
    """
    n, k, dims = x.shape[0], c.shape[0], x.shape[1]
    if k < 2 or not dims:
        return np.zeros(n, dtype=np.int64)
    if n < FEW:
        return nearest(x, c)[0]
    labels = np.empty(n, dtype=np.int64)
    with np.errstate(over="ignore", invalid="ignore"):
        middle = np.median(c, axis=0)
        centred = (c - middle).astype(np.float32)
        lengths = np.einsum("ij,ij->i", centred, centred)[:, None]
        slack = np.float32(16 * (dims + 4) * np.finfo(np.float32).eps)
        # Subtracting the middle rounds too, in double precision.
        least = np.float32(64 * np.finfo(np.float64).eps * (middle @ middle))
        lowest = np.hstack([-2 * centred, lengths - slack * lengths])
        highest = np.hstack([-2 * centred, lengths + slack * lengths])
        # Of the centroids near a row: the sum of their numbers, and how many they are.
        count = np.array([np.arange(k), np.ones(k)], dtype=np.float32)
        # Memory used again for every block; the last of the rows' values meets the lengths.
        shifted, single = np.empty((dims, BLOCK)), np.ones((dims + 1, BLOCK), dtype=np.float32)
        held = np.empty(k * BLOCK, dtype=np.float32), np.empty(k * BLOCK, dtype=np.float32)
        for lo in range(0, n, BLOCK):
            size = min(BLOCK, n - lo)
            rows = single[:, :size]
            rows[:-1] = np.subtract(x[lo : lo + size].T, middle[:, None], out=shifted[:, :size])
            estimate, near = (a[: k * size].reshape(k, size) for a in held)
            most = np.matmul(highest, rows, out=estimate).min(axis=0)
            most += slack * np.einsum("ji,ji->i", rows[:-1], rows[:-1]) + least
            np.less_equal(np.matmul(lowest, rows, out=estimate), most, out=near, casting="unsafe")
            labels[lo : lo + size], found = count @ near
            unsure = np.flatnonzero(found != 1)
            if len(unsure):
                labels[lo + unsure] = nearest(x[lo + unsure], c)[0]
    return labels


class SingleRows:
    """Rows of one set in single precision, counted from ``middle``, for the estimates of several runs."""

    def __init__(self, x: np.ndarray, middle: np.ndarray):
        n, dims = x.shape
        self.x, self.middle = x, middle
        self.slack = np.float32(16 * (dims + 4) * np.finfo(np.float32).eps)
        # The last of the rows' values meets the lengths of the centroids.
        self.rows = np.ones((dims + 1, n), dtype=np.float32)
        with np.errstate(over="ignore", invalid="ignore"):
            np.subtract(x.T, middle[:, None], out=self.rows[:-1], casting="unsafe")
            self.room = np.einsum("ji,ji->i", self.rows[:-1], self.rows[:-1])
            self.room *= self.slack
            self.room += np.float32(64 * np.finfo(np.float64).eps * (middle @ middle))

    def doubtful(self, c: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Indices of the rows whose nearest centroid in ``c`` may be another than in ``before``.

        All other rows have a single centroid within the rounding errors of the least estimate, the
        same one both times.  Errors grow with a centroid's length, so centroids of like length are
        judged together.
        """
        found = []
        with np.errstate(over="ignore", invalid="ignore"):
            pair = [(centroids - self.middle).astype(np.float32) for centroids in (c, before)]
            lengths = [np.einsum("ij,ij->i", m, m) for m in pair]
            longest = np.maximum(*lengths)
            order = np.argsort(longest)
            bands = [0]
            for i, length in enumerate(longest[order]):
                if length > 64 * longest[order[bands[-1]]]:
                    bands.append(i)
            bands = [(lo, hi, 2 * self.slack * longest[order[hi - 1]]) for lo, hi in zip(bands, [*bands[1:], len(order)])]
            weights = [np.hstack([-2 * m, (1 - self.slack) * n[:, None]])[order] for m, n in zip(pair, lengths)]
            size = 4 * BLOCK
            held = np.empty(len(c) * size, dtype=np.float32)
            count = np.uint8 if len(c) < 256 else np.int64
            for lo in range(0, len(self.x), size):
                rows, room = self.rows[:, lo : lo + size], self.room[lo : lo + size]
                estimate = held[: len(c) * len(room)].reshape(len(c), len(room))
                near = []
                for weight in weights:
                    np.matmul(weight, rows, out=estimate)
                    most = np.minimum.reduce([estimate[a:b].min(axis=0) + error for a, b, error in bands])
                    most += room
                    near.append(estimate <= most)
                either = np.logical_or(*near, out=near[0])
                # A row without a number as its estimate is near to nothing.
                found.append(lo + np.flatnonzero(np.add.reduce(either.view(np.uint8), axis=0, dtype=count) != 1))
        return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def own_distances(x: np.ndarray, c: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``x`` to the centroid of its label, as :func:`squared_distances` has it."""
    d, diff = np.zeros((2, len(x)))
    with np.errstate(over="ignore", invalid="ignore"):
        for j in range(x.shape[1]):
            c[:, j].take(labels, out=diff, mode="clip")
            np.subtract(x[:, j], diff, out=diff)
            diff *= diff
            d += diff
    return d


def batch_matrices(batch: pa.RecordBatch, model: dict):
    """Yield ``(set_id, row_index, X)`` for each set of the batch that has runs in ``model``."""
    set_ids = batch.column("set_id").to_numpy(zero_copy_only=False)
    feats = batch.column("features")
    if isinstance(feats, pa.ChunkedArray):
        feats = feats.combine_chunks()
    offsets = feats.offsets.to_numpy()
    values = feats.values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    for s in np.unique(set_ids):
        runs = model.get(int(s))
        if not runs:
            continue
        rows = np.nonzero(set_ids == s)[0]
        d = runs[0].centroids.shape[1]
        first, last = rows[0], rows[-1]
        if last - first + 1 == len(rows) and offsets[last + 1] - offsets[first] == len(rows) * d:
            x = values[offsets[first] : offsets[last + 1]].reshape(len(rows), d)
        else:
            x = values[offsets[rows][:, None] + np.arange(d)[None, :]]
        yield int(s), rows, x, runs


PACKED_DDL = "set_id bigint, n bigint, coordinates binary"
#: A block of packed points ends with the first batch that fills it so far.
PACKED_POINTS = 25_000


def pack_points(batches):
    """The points of each set that follow each other as rows of many points, dimension after dimension.

    A pass over packed points moves blocks of memory instead of single numbers, and what it does once
    for each block and run counts little.
    """

    def packed(set_id: int, parts: list[np.ndarray]) -> pa.RecordBatch:
        x = np.concatenate(parts)
        columns = [pa.array([v], t) for v, t in ((set_id, pa.int64()), (len(x), pa.int64()), (x.T.tobytes(), pa.binary()))]
        return pa.RecordBatch.from_arrays(columns, names=["set_id", "n", "coordinates"])

    current, parts = None, []
    for batch in batches:
        ids = batch.column("set_id").to_numpy(zero_copy_only=False)
        features = batch.column("features")
        offsets, values = features.offsets.to_numpy(), features.values.to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else []
        for lo, hi in zip(starts, np.append(starts[1:], len(ids))):
            if parts and (ids[lo] != current or sum(map(len, parts)) >= PACKED_POINTS):
                yield packed(current, parts)
                parts = []
            x = values[offsets[lo] : offsets[hi]].reshape(hi - lo, -1) if offsets[hi] > offsets[lo] else np.zeros((hi - lo, 0))
            current = int(ids[lo])
            parts.append(x.astype(np.float64))
    if parts:
        yield packed(current, parts)


def packed_matrices(batch: pa.RecordBatch, model: dict):
    """As :func:`batch_matrices`, for packed points and without row numbers."""
    for set_id, n, coordinates in zip(*(batch.column(c) for c in ("set_id", "n", "coordinates"))):
        runs = model.get(set_id.as_py())
        if runs:
            x = np.frombuffer(coordinates.as_buffer(), np.float64).reshape(runs[0].centroids.shape[1], n.as_py())
            yield set_id.as_py(), None, x.T, runs


STATS_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("run_id", pa.int64()),
        ("cluster_id", pa.int32()),
        ("n", pa.int64()),
        ("changes", pa.int64()),
        ("inertia", pa.float64()),
        ("sums", pa.list_(pa.float64())),
    ]
)


def sums_by_label(labels: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """(k, D) sums of the rows of ``x`` with each label."""
    if not x.shape[1]:
        return np.zeros((k, 0))
    return np.stack([np.bincount(labels, weights=x[:, j], minlength=k) for j in range(x.shape[1])], axis=1)


def whole_sums(x: np.ndarray, run: RunModel) -> list[np.ndarray]:
    """Per cluster: points, label changes, squared distances to the centroid, and coordinate sums."""
    k = len(run.centroids)
    lab = nearest_labels(x, run.centroids)
    prev = 0 if run.previous is None else nearest_labels(x, run.previous)
    return [
        np.bincount(lab, minlength=k).astype(np.int64),
        np.bincount(lab, weights=(lab != prev).astype(np.float64), minlength=k),
        np.bincount(lab, weights=own_distances(x, run.centroids, lab), minlength=k),
        sums_by_label(lab, x, k),
    ]


def changed_sums(x: np.ndarray, run: RunModel, rows: np.ndarray) -> list[np.ndarray]:
    """As :func:`whole_sums`, but what each cluster gains and loses by the points that change their label.

    All such points are among ``rows``.  Coordinates count from the cluster's centroid.  A last column
    of the sums holds the squared distances of gained and lost points together.
    """
    x, k = x[rows], len(run.centroids)
    lab, prev = nearest_labels(x, run.centroids), nearest_labels(x, run.previous)
    changed = lab != prev
    x, lab, prev = x[changed], lab[changed], prev[changed]
    labels, sign = np.concatenate([lab, prev]), np.repeat([1.0, -1.0], len(x))
    apart = np.concatenate([x, x]) - run.centroids[labels]
    squares = np.einsum("ij,ij->i", apart, apart)
    return [
        np.bincount(labels, weights=sign, minlength=k).astype(np.int64),
        np.bincount(lab, minlength=k).astype(np.float64),
        np.bincount(labels, weights=sign * squares, minlength=k),
        sums_by_label(labels, np.column_stack([sign[:, None] * apart, squares]), k),
    ]


def iteration_partials(batches, model: dict, matrices=batch_matrices):
    """Per-partition partial statistics of one Lloyd iteration for every run of ``model``.

    For each run and cluster that received points in this partition: point count,
    label changes against the previous centroids (or against all-zero labels in
    the first iteration), the sum of squared distances to the assigned centroid,
    and per-dimension coordinate sums.  At most K rows per run leave the task.
    Runs with ``changes_only`` get the sums of :func:`changed_sums` instead.
    ``matrices`` reads the batches: :func:`batch_matrices` or :func:`packed_matrices`.
    """
    acc: dict[int, list] = {}
    for batch in batches:
        if batch.num_rows == 0:
            continue
        for _, _, x, runs in matrices(batch, model):
            single = None
            for run in runs:
                if run.changes_only:
                    single = single or SingleRows(x, np.median(run.centroids, axis=0))
                    found = changed_sums(x, run, single.doubtful(run.centroids, run.previous))
                else:
                    found = whole_sums(x, run)
                held = acc.get(run.run_id)
                acc[run.run_id] = found if held is None else [total + part for total, part in zip(held, found)]
    run_ids, cluster_ids, ns, chs, ins, offs, vals = [], [], [], [], [], [0], []
    for run_id, (counts, changes, inertia, sums) in acc.items():
        for c in np.flatnonzero((counts != 0) | (changes != 0) | sums.any(axis=1)):
            run_ids.append(run_id)
            cluster_ids.append(int(c))
            ns.append(int(counts[c]))
            chs.append(int(round(changes[c])))
            ins.append(float(inertia[c]))
            vals.append(sums[c])
            offs.append(offs[-1] + sums.shape[1])
    flat = np.concatenate(vals) if vals else np.zeros(0)
    from pyspark import TaskContext

    ctx = TaskContext.get()
    part = ctx.partitionId() if ctx is not None else 0
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([part] * len(run_ids), pa.int32()),
            pa.array(run_ids, pa.int64()),
            pa.array(cluster_ids, pa.int32()),
            pa.array(ns, pa.int64()),
            pa.array(chs, pa.int64()),
            pa.array(ins, pa.float64()),
            pa.ListArray.from_arrays(pa.array(offs, pa.int32()), pa.array(flat, pa.float64())),
        ],
        schema=STATS_SCHEMA,
    )


BORDER_DDL = "run_id bigint, part int, block int, reach double, n bigint, coordinates binary"
#: Points near a border that are kept of one run, so that a single task can hold them.
BORDER_POINTS = 100_000
#: Points are near a border if they could change their label once the centroids moved this many times as far again.
FARTHEST = 50.0


def last_moves(run: RunModel) -> np.ndarray:
    """How far each centroid moved in the last iteration; those that hardly moved count a tenth of the middle one."""
    with np.errstate(over="ignore", invalid="ignore"):
        moves = np.sqrt(((run.centroids - run.previous) ** 2).sum(axis=1))
    return np.maximum(moves, np.median(moves[moves > 0]) / 10) if (moves > 0).any() else moves


def moves_to_change(x: np.ndarray, run: RunModel) -> np.ndarray:
    """How many times its last move every centroid can go from where it is before a row may change its label."""
    moves = last_moves(run)
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        d = np.sqrt(squared_distances(x, run.centroids))
        rows, own = np.arange(len(x)), np.argmin(d, axis=1)
        least = d[rows, own][:, None]
        # The last term is far above the rounding errors of distances.
        times = (d - least - 1e-9 * (d + least)) / (moves + moves[own][:, None])
    times[rows, own] = np.inf
    return np.where(np.isnan(times), 0.0, times).min(axis=1)


def border_points(batches, model: dict):
    """The packed points of each run that may change their label soon, as one row per run and block.

    No other point changes its label while every centroid stays within ``reach`` times its last move.
    Of a run at most about ``BORDER_POINTS`` points are kept: where more are near a border, the
    reach is shorter.
    """
    from pyspark import TaskContext

    part, block = TaskContext.get().partitionId(), 0
    for batch in batches:
        for _, _, x, runs in packed_matrices(batch, model):
            block += 1
            for run in runs:
                pieces = np.array_split(x, 1 + len(x) * len(run.centroids) // 100_000)
                times, reach = np.concatenate([moves_to_change(piece, run) for piece in pieces]), FARTHEST
                room = -(-BORDER_POINTS * len(x) // int(run.sizes.sum()))
                if np.count_nonzero(times < reach) > room:
                    reach = float(np.partition(times, room)[room])
                kept = x[times < reach]
                values = run.run_id, part, block, reach, len(kept), kept.T.tobytes()
                types = pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.int64(), pa.binary()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(values, types)],
                    names=["run_id", "part", "block", "reach", "n", "coordinates"],
                )


LABEL_SCHEMA = pa.schema(
    [
        ("run_id", pa.int64()),
        ("point_id", pa.int64()),
        ("cluster_id", pa.int32()),
        ("dist2", pa.float64()),
        ("nearest", pa.int32()),
        ("d1", pa.float64()),
        ("d2", pa.float64()),
    ]
)


def label_schema(extras: list[tuple[str, pa.DataType]]) -> pa.Schema:
    return pa.schema(list(LABEL_SCHEMA) + [pa.field(n, t) for n, t in extras])


def label_points(batches, model: dict, extras: tuple[str, ...] = ()):
    """Label every point with each run of its set.

    Columns named in ``extras`` are carried through from the input unchanged.

    ``cluster_id`` is the nearest of the run's *previous* centroids when given (the
    last assignment of a finished fit), else of its centroids; ``dist2`` is the
    distance to the *current* centroid of that label; ``nearest``, ``d1`` and
    ``d2`` describe the current centroids: the closest cluster and the smallest
    and second smallest distances.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        point_ids = batch.column("point_id").to_numpy(zero_copy_only=False)
        extra_cols = [batch.column(e) for e in extras]
        schema = label_schema([(e, batch.schema.field(e).type) for e in extras])
        for _, rows, x, runs in batch_matrices(batch, model):
            taken = [c.take(pa.array(rows)) for c in extra_cols]
            for run in runs:
                lab, d = last_labels(x, run)
                near = np.argmin(d, axis=1) if d.shape[1] else lab
                idx = np.arange(len(rows))
                if d.shape[1] >= 2:
                    part = np.partition(d, 1, axis=1)
                    d1, d2 = part[:, 0], part[:, 1]
                else:
                    d1 = d[:, 0]
                    d2 = d1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(rows), run.run_id, dtype=np.int64)),
                        pa.array(point_ids[rows].astype(np.int64)),
                        pa.array(lab.astype(np.int32)),
                        pa.array(d[idx, lab]),
                        pa.array(near.astype(np.int32)),
                        pa.array(d1),
                        pa.array(d2),
                        *taken,
                    ],
                    schema=schema,
                )


def assign_points(batches, model: dict, extras: tuple[str, ...] = ()):
    """``run_id``, ``point_id`` and last label ``cluster_id`` of every point and run, then the ``extras``.

    Runs that label alike are labelled once.
    """
    for batch in batches:
        point_ids = batch.column("point_id").cast(pa.int64())
        for _, rows, x, runs in batch_matrices(batch, model):
            rows = pa.array(rows)
            ids, taken = point_ids.take(rows), [batch.column(e).take(rows) for e in extras]
            found: dict[tuple, pa.Array] = {}
            for run in runs:
                last = run.centroids if run.previous is None else run.previous
                key = last.tobytes()
                if key not in found:
                    found[key] = pa.array(nearest_labels(x, last).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), run.run_id, dtype=np.int64)), ids, found[key], *taken],
                    names=["run_id", "point_id", "cluster_id", *extras],
                )


COST_SCHEMA = pa.schema(
    [("run_id", pa.int64()), ("cluster_id", pa.int32()), ("size", pa.int64()), ("inertia", pa.float64())]
)


def last_labels(x: np.ndarray, run: RunModel) -> tuple[np.ndarray, np.ndarray]:
    """Label of each row in the run's last assignment, and distances to its current centroids."""
    near, d = nearest(x, run.centroids)
    return (near if run.previous is None else nearest_labels(x, run.previous)), d


def per_cluster_sums(batches, model: dict, measure, schema: pa.Schema):
    """Count and sum of ``measure(run, labels, distances)`` per run and cluster: one row each per task.

    ``measure`` returns a number for each point, or None to leave the run out.  It is asked once for
    runs with equal centres, whose clusters hold the same points.
    """
    totals: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for _, _, x, runs in batch_matrices(batch, model):
            found: dict[tuple, tuple | None] = {}
            for run in runs:
                key, k = run.centres(), len(run.centroids)
                if key not in found:
                    labels, d = last_labels(x, run)
                    measured = measure(run, labels, d)
                    found[key] = None if measured is None else (
                        np.bincount(labels, minlength=k), np.bincount(labels, weights=measured, minlength=k)
                    )
                if found[key] is None:
                    continue
                sums = totals.setdefault(run.run_id, [np.zeros(k, dtype=np.int64), np.zeros(k)])
                for total, part in zip(sums, found[key]):
                    total += part
    rows = [
        (run_id, int(c), int(counts[c]), float(sums[c]))
        for run_id, (counts, sums) in totals.items()
        for c in np.flatnonzero(counts)
    ]
    columns = zip(*rows) if rows else [[]] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def final_costs(batches, model: dict):
    """Size of each cluster and its squared distances to the final centroid, summed per task."""

    def own_distance(run: RunModel, labels: np.ndarray, d: np.ndarray) -> np.ndarray:
        return d[np.arange(len(labels)), labels]

    yield from per_cluster_sums(batches, model, own_distance, COST_SCHEMA)
