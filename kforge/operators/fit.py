"""Deterministic Lloyd k-means for many fit requests at once.

Each request ("run") clusters the clean points of one set with K clusters,
seeded by the set's first K points in ``point_id`` order.  Iteration t labels
every point with its nearest centroid (exact ties to the lowest cluster id),
counts label changes against iteration t-1 (all labels start at 0), then moves
every centroid to the mean of its points, an empty cluster keeping its
centroid.  A run stops after the first iteration with no change or at its cap;
its centroids are those after the last update and its labels those of the last
assignment.

Execution plan per iteration, for all active runs together:

* the points are checkpointed once, packed into blocks, dealt evenly to the tasks and cached;
  no iteration shuffles them;
* runs of one set with equal centroids go the same way and are computed once;
* the centroids of the active runs (K x D doubles per run, twice: this
  iteration and the previous one) are broadcast after a size check; runs are
  split into groups whose model fits ``max_model_bytes``;
* one scan runs an Arrow kernel that labels each point with both centroid sets
  (so previous labels need no stored label table and no join) and emits at most
  K partial rows per run and partition;
* on large sets the later iterations look for points that change their label, and only those
  alter the size, centroid and scatter (squared distances to the mean) of a cluster;
* a run that goes on for long has few such points, all near a border between clusters.  One scan
  collects the points that can change while the centroids stay close to where they are, and one
  task per run makes all iterations up to there with them alone;
* a small ``groupBy(run_id, cluster_id)`` merges the partials and at most K
  rows per run reach the driver, which forms the next centroids.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kforge.functions.vectors import array_sums, gather_sums
from kforge.operators.kernels import (
    BORDER_DDL,
    BORDER_POINTS,
    COST_SCHEMA,
    LABEL_SCHEMA,
    PACKED_DDL,
    STATS_SCHEMA,
    RunModel,
    SingleRows,
    assign_points,
    border_points,
    changed_sums,
    final_costs,
    iteration_partials,
    label_points,
    last_moves,
    pack_points,
    packed_matrices,
)
from kforge.operators.layout import by_set
from kforge.session import DEFAULT_MAX_ITER, reliable, ship_package, work_dir
from kforge.sources import fs

DEFAULT_MAX_MODEL_BYTES = 64 * 1024 * 1024
DEFAULT_MAX_PARTIAL_ROWS = 200_000
#: Sets of fewer points are summed whole in every iteration.
CHANGES_FROM = 20_000
#: Least share of a cluster's scatter that may be left when points are taken off: rounding errors grow as it falls.
LEAST_LEFT = 1e-4
#: Most fits end within this many iterations; later ones look at the points near a border alone.
LATE = 12


def _merge_partials(partials: pa.Table) -> dict:
    """Sum per-partition partial statistics on the driver, in partition order.

    Adding the partials in a fixed order makes the floating-point sums the same
    whatever order the tasks finished in.
    """
    if not partials.num_rows:
        return {}
    partials = partials.sort_by([(name, "ascending") for name in ("run_id", "cluster_id", "part")]).combine_chunks()
    run, cluster, n, changes, inertia = (
        partials[name].to_numpy() for name in ("run_id", "cluster_id", "n", "changes", "inertia")
    )
    first = np.append(True, (run[1:] != run[:-1]) | (cluster[1:] != cluster[:-1]))
    group, starts = np.cumsum(first) - 1, np.flatnonzero(first)
    # The coordinate sums of each group stand one after another.
    widths = pc.list_value_length(partials["sums"]).to_numpy()
    ends = np.cumsum(widths[starts])
    place = np.arange(widths.sum()) - np.repeat(np.cumsum(widths) - widths, widths)
    place += np.repeat((ends - widths[starts])[group], widths)
    sums = np.bincount(place, weights=pc.list_flatten(partials["sums"]).to_numpy(), minlength=int(ends[-1]))
    merged: dict[int, list] = {}
    for row in zip(
        run[starts].tolist(),
        cluster[starts].tolist(),
        np.add.reduceat(n, starts).tolist(),
        np.add.reduceat(changes, starts).tolist(),
        np.bincount(group, weights=inertia).tolist(),
        np.split(sums, ends[:-1]),
    ):
        merged.setdefault(row[0], []).append(row[1:])
    return merged


def first_k(points: DataFrame, runs: DataFrame, kmax: int, with_ids: bool = False) -> DataFrame:
    """Seeds of every run: the first k points of its set, in point_id order, as clusters 0..k-1.

    ``row_number() <= kmax`` with a literal bound lets Spark cut each set to
    ``kmax`` rows inside every map task before the shuffle, so a hot set sends at
    most ``kmax`` rows per partition to the final ranking.  ``with_ids`` adds ``point_id``.
    """
    order = Window.partitionBy("set_id").orderBy("point_id")
    top = (
        points.select("set_id", "point_id", "features")
        .withColumn("_rn", F.row_number().over(order))
        .filter(F.col("_rn") <= F.lit(int(kmax)))
    )
    return (
        top.join(runs.select("run_id", "set_id", "k"), "set_id")
        .filter(F.col("_rn") <= F.col("k"))
        .select(
            "run_id",
            (F.col("_rn") - 1).cast("int").alias("cluster_id"),
            *(["point_id"] if with_ids else []),
            F.col("features").alias("centroid"),
        )
    )


@dataclass
class RunState:
    run_id: int
    set_id: int
    k: int
    cap: int
    dims: int
    centroids: np.ndarray
    previous: np.ndarray | None = None
    t: int = 0
    active: bool = True
    history: list = field(default_factory=list)
    inertia: list = field(default_factory=list)
    sizes: np.ndarray | None = None
    #: Squared distances of each cluster's points to their mean; None if the next iteration has to sum all points.
    scatter: np.ndarray | None = None
    #: Iteration from which on points near a border are collected.
    late: int = LATE

    def to_row(self) -> dict:
        return {
            "run_id": self.run_id,
            "set_id": self.set_id,
            "k": self.k,
            "cap": self.cap,
            "dims": self.dims,
            "t": self.t,
            "active": self.active,
            "centroids": self.centroids.tolist(),
            "previous": None if self.previous is None else self.previous.tolist(),
            "history": [int(x) for x in self.history],
            "inertia": [float(x) for x in self.inertia],
            "sizes": None if self.sizes is None else [int(x) for x in self.sizes],
            "scatter": None if self.scatter is None else self.scatter.tolist(),
        }

    @classmethod
    def from_row(cls, r) -> "RunState":
        return cls(
            run_id=r["run_id"],
            set_id=r["set_id"],
            k=r["k"],
            cap=r["cap"],
            dims=r["dims"],
            centroids=np.array(r["centroids"], dtype=np.float64).reshape(r["k"], r["dims"]),
            previous=None
            if r["previous"] is None
            else np.array(r["previous"], dtype=np.float64).reshape(r["k"], r["dims"]),
            t=r["t"],
            active=r["active"],
            history=list(r["history"]),
            inertia=list(r["inertia"]),
            sizes=None if r["sizes"] is None else np.array(r["sizes"], dtype=np.int64),
            scatter=None if r["scatter"] is None else np.array(r["scatter"], dtype=np.float64),
        )

    def advance(self, found: list) -> bool:
        """Apply one iteration's sums, rows of (cluster, n, changes, inertia, sums).

        Returns False, and leaves the run as it was, if all points have to be summed for the result to be exact.
        """
        counts, changes, inertia, gross = np.zeros(self.k, dtype=np.int64), 0, np.zeros(self.k), np.zeros(self.k)
        sums = np.zeros((self.k, self.dims))
        for c, n, changed, cost, values in found:
            counts[c], inertia[c], sums[c] = n, cost, values[: self.dims]
            changes += changed
            if self.scatter is not None:
                gross[c] = values[self.dims]
        with np.errstate(over="ignore", invalid="ignore"):
            touched = gross > 0
            if self.scatter is None:
                touched, gross = counts > 0, inertia
            else:
                counts, inertia, gross = counts + self.sizes, inertia + self.scatter, gross + self.scatter
            filled = counts > 0
            new = self.centroids.copy()
            if self.scatter is None:
                new[filled] = sums[filled] / counts[filled][:, None]
            else:
                new[filled] += sums[filled] / counts[filled][:, None]
            left = np.where(filled, inertia - counts * ((new - self.centroids) ** 2).sum(axis=1), 0.0)
            exact = bool((left >= LEAST_LEFT * gross)[touched & filled].all())
        if self.scatter is not None and not exact:
            self.scatter = None
            return False
        self.previous, self.centroids, self.sizes = self.centroids, new, counts
        # Where many points still change, looking for them takes longer than summing all.
        few = counts.sum() >= max(CHANGES_FROM if self.t + 1 < LATE else 0, 5 * changes)
        self.scatter = left if exact and few else None
        self.history.append(int(changes))
        self.inertia.append(float(inertia[filled].sum()))
        self.t += 1
        self.active = changes > 0 and self.t < self.cap
        return True

    def settling(self) -> bool:
        """Whether so few points change that those near a border should last for several iterations."""
        return self.scatter is not None and self.t >= self.late and 20 * self.history[-1] <= BORDER_POINTS

    def model(self, final: bool = False) -> RunModel:
        changes_only = not final and self.scatter is not None
        return RunModel(int(self.run_id), self.centroids, self.previous, self.sizes, changes_only=changes_only)

    def advance_near(self, x: np.ndarray, reach: float) -> None:
        """Iterate with the points ``x`` alone while no other point can change its label.

        That is sure while every centroid stays within ``reach`` times its last move.
        """
        start, room, single = self.centroids, reach * last_moves(self.model()), None
        while self.active and self.scatter is not None:
            with np.errstate(over="ignore", invalid="ignore"):
                away = [np.sqrt(((c - start) ** 2).sum(axis=1)) for c in (self.centroids, self.previous)]
            if not (np.maximum(*away) <= room).all():
                return
            run = self.model()
            single = single or SingleRows(x, np.median(start, axis=0))
            n, changes, inertia, sums = changed_sums(x, run, single.doubtful(run.centroids, run.previous))
            self.advance(list(zip(range(self.k), n, changes.astype(np.int64), inertia, sums)))

    def follow(self, ahead: RunState) -> None:
        """Take over the iterations that ``ahead``, a run alike, has made since."""
        self.centroids, self.previous, self.sizes, self.scatter = ahead.centroids, ahead.previous, ahead.sizes, ahead.scatter
        if ahead.t < self.t + 5:
            self.late = ahead.t + 10
        if ahead.history:
            self.history += ahead.history
            self.inertia += ahead.inertia
            self.t = ahead.t
            self.active = self.history[-1] > 0 and self.t < self.cap


STATE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("set_id", T.LongType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("cap", T.IntegerType()),
        T.StructField("dims", T.IntegerType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("centroids", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("previous", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("history", T.ArrayType(T.LongType())),
        T.StructField("inertia", T.ArrayType(T.DoubleType())),
        T.StructField("sizes", T.ArrayType(T.LongType())),
        T.StructField("scatter", T.ArrayType(T.DoubleType())),
    ]
)


def model_of(states, final: bool = False) -> dict:
    """Map set_id -> runs, for the kernels.  ``final`` keeps runs that have stopped."""
    model: dict[int, list] = {}
    for s in states:
        if s.active or final:
            model.setdefault(int(s.set_id), []).append(s.model(final))
    return model


def scan_sets(points: DataFrame, model: dict, kernel, ddl: str) -> DataFrame:
    """``kernel(batches, model)`` over the points of the sets in ``model``, which is broadcast.

    The caller keeps the model within its byte budget.
    """
    bc = points.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        yield from kernel(batches, bc.value)

    return points.filter(F.col("set_id").isin(sorted(model))).mapInArrow(run, ddl)


def model_bytes(k: int, dims: int) -> int:
    return 2 * 8 * int(k) * max(int(dims), 1) + 64


class FitResult:
    """Outcome of a multi-run fit, read from the final run states written per group of runs.

    Centroids, history and run summaries are projections of the written state
    table.  Labels need each group's final model: it is read back one group at
    a time (bounded by the model budget) and broadcast to label the points.
    """

    def __init__(self, spark: SparkSession, points: DataFrame, results: str | None, extras=()):
        self.spark = spark
        self.points = points
        self.results = results
        self.extras = tuple(extras)

    def _states(self) -> DataFrame:
        schema = T.StructType(STATE_SCHEMA.fields + [T.StructField("group", T.IntegerType())])
        if self.results is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.results)

    def _groups(self) -> list[int]:
        if self.results is None:
            return []
        return [int(n.split("=", 1)[1]) for n in fs.list_names(self.results) if n.startswith("group=")]

    def centroids(self) -> DataFrame:
        """One row per run and cluster: run_id, cluster_id, size, centroid, iterations."""
        return self._states().select(
            "run_id", F.posexplode("centroids").alias("cluster_id", "centroid"), "sizes", "t"
        ).select(
            "run_id",
            F.col("cluster_id").cast("int").alias("cluster_id"),
            F.col("sizes")[F.col("cluster_id")].alias("size"),
            "centroid",
            F.col("t").alias("iterations"),
        )

    def history(self) -> DataFrame:
        """One row per run and iteration: run_id, iteration, changes, inertia."""
        return self._states().select(
            "run_id", F.posexplode("history").alias("iteration", "changes"), "inertia"
        ).select(
            "run_id",
            F.col("iteration").cast("int").alias("iteration"),
            "changes",
            F.col("inertia")[F.col("iteration")].alias("inertia"),
        )

    def runs(self) -> DataFrame:
        """One row per run: run_id, set_id, k, cap, iterations."""
        return self._states().select("run_id", "set_id", "k", "cap", F.col("t").alias("iterations"))

    def labels(self, chosen: DataFrame | None = None) -> DataFrame:
        """Every point of every run with its last label and distances to the final centroids.

        ``chosen`` (run_id) limits the runs.

        Columns: run_id, point_id, cluster_id (last assignment), dist2 (to the final
        centroid of that label), nearest (closest final centroid), d1, d2 (smallest
        and second smallest distance to the final centroids), then the extra point
        columns the engine was given.
        """
        extras = self.extras
        return self.scan(
            lambda batches, model: label_points(batches, model, extras),
            ddl_of(LABEL_SCHEMA) + self._extra_ddl(),
            chosen=chosen,
        )

    def assignments(self, chosen: DataFrame | None = None) -> DataFrame:
        """Last label of every point of every run: run_id, point_id, cluster_id, then the extra columns.

        As :meth:`labels`, without the distances to all centroids.
        """
        extras = self.extras
        return self.scan(
            lambda batches, model: assign_points(batches, model, extras),
            "run_id bigint, point_id bigint, cluster_id int" + self._extra_ddl(),
            chosen=chosen,
        )

    def _extra_ddl(self) -> str:
        return "".join(
            f", {f.name} {f.dataType.simpleString()}" for f in self.points.schema.fields if f.name in self.extras
        )

    def costs(self) -> DataFrame:
        """Per run and cluster with points: run_id, cluster_id, size, inertia (to the final centroid).

        Each task sends at most one row per run and cluster.
        """
        return (
            self.scan(final_costs, ddl_of(COST_SCHEMA))
            .groupBy("run_id", "cluster_id")
            .agg(F.sum("size").alias("size"), F.sum("inertia").alias("inertia"))
        )

    def scan(
        self, kernel, ddl: str, per_cluster: DataFrame | None = None, chosen: DataFrame | None = None
    ) -> DataFrame:
        """``kernel(batches, model)`` over all points with the final models of their runs.

        ``per_cluster`` (run_id, cluster_id, ``value``) puts one number per cluster into each
        :class:`RunModel`, NaN where it has no row.  ``chosen`` (run_id) limits the runs.
        """
        out = None
        for g in self._groups():
            states = self.spark.read.schema(STATE_SCHEMA).parquet(f"{self.results}/group={g}")
            if chosen is not None:
                states = states.join(chosen.select("run_id"), "run_id", "left_semi")
            model = model_of([RunState.from_row(r.asDict()) for r in states.collect()], final=True)
            if per_cluster is not None:
                runs = {run.run_id: run for runs in model.values() for run in runs}
                for run in runs.values():
                    run.values = np.full(len(run.centroids), np.nan)
                for r in per_cluster.join(states.select("run_id"), "run_id", "left_semi").collect():
                    runs[r["run_id"]].values[r["cluster_id"]] = r["value"]
            if model:
                part = scan_sets(self.points, model, kernel, ddl)
                out = part if out is None else out.unionByName(part)
        return self.spark.createDataFrame([], ddl) if out is None else out


def ddl_of(schema) -> str:
    names = {
        "int64": "bigint",
        "int32": "int",
        "double": "double",
        "list<item: double>": "array<double>",
    }
    return ", ".join(f"{f.name} {names[str(f.type)]}" for f in schema)


class LloydEngine:
    """Fits many runs over one table of clean points ``(set_id, point_id, features)``.

    With ``cache_points`` the engine checkpoints and caches its own copy of the
    points, laid out by ``(set_id, point_id)``; without it the caller passes a
    table that is already reliable, cached and laid out so.
    """

    def __init__(
        self,
        spark: SparkSession,
        points: DataFrame,
        dims: dict[int, int] | None = None,
        max_model_bytes: int | None = None,
        cache_points: bool = True,
        extras: tuple[str, ...] = (),
    ):
        self.spark = spark
        ship_package(spark)
        self.extras = tuple(extras)
        carried = [e for e in self.extras if e not in ("set_id", "point_id", "features")]
        base = points.select("set_id", "point_id", "features", *carried)
        if cache_points:
            # Laid out by set and point: each cached batch covers a narrow range
            # of sets, so the per-iteration filter on the active sets skips the
            # batches of sets whose runs have ended.
            self.points = reliable(by_set(base), spark)
        else:
            self.points = base
        self.dims = dims
        conf = spark.conf.get("kforge.fit.maxModelBytes", None)
        self.max_model_bytes = int(max_model_bytes or conf or DEFAULT_MAX_MODEL_BYTES)
        self.max_partial_rows = int(spark.conf.get("kforge.fit.maxDriverPartialRows", str(DEFAULT_MAX_PARTIAL_ROWS)))
        self._cached = [self.points] if cache_points else []
        self._packed_sets: set[int] = set()

    @cached_property
    def num_partitions(self) -> int:
        """Tasks of an iteration: a multiple of the cores, so that no core waits while the last few run."""
        cores = self.spark.sparkContext.defaultParallelism
        return -(-self.points.rdd.getNumPartitions() // cores) * cores

    def _meta(self, runs: DataFrame) -> list:
        return sorted(
            runs.select(
                "run_id",
                "set_id",
                "k",
                F.coalesce("max_iter", F.lit(DEFAULT_MAX_ITER)).alias("cap"),
                "dims",
            ).collect(),
            key=lambda r: r["run_id"],
        )

    def release(self) -> None:
        """Drop the tables that the engine caches; results stay readable from the checkpoint folder."""
        for table in self._cached:
            table.unpersist()
        self._cached = []

    def groups(self, runs: DataFrame, per_cluster: int = 1) -> list[list]:
        """Rows of ``runs`` in groups whose models, of ``per_cluster`` * k centroids, fit ``max_model_bytes``."""
        return self._groups(self._meta(runs), per_cluster)

    def _groups(self, meta: list, per_cluster: int = 1) -> list[list]:
        """Runs in run_id order, cut into groups whose model fits ``max_model_bytes``."""
        groups, current, used = [], [], 0
        for r in meta:
            size = model_bytes(r["k"] * per_cluster, r["dims"])
            if current and used + size > self.max_model_bytes:
                groups.append(current)
                current, used = [], 0
            current.append(r)
            used += size
        if current:
            groups.append(current)
        return groups

    def _seed_states(self, seeds: DataFrame, group: list) -> list[RunState]:
        ids = [r["run_id"] for r in group]
        by_run: dict[int, dict[int, list]] = {}
        for r in seeds.filter(F.col("run_id").isin(ids)).collect():
            by_run.setdefault(r["run_id"], {})[r["cluster_id"]] = r["centroid"]
        states = []
        for r in group:
            cents = by_run.get(r["run_id"], {})
            if r["k"] < 1 or len(cents) != r["k"]:
                raise ValueError(
                    f"run {r['run_id']} asks for K = {r['k']} but its set has only {len(cents)} points to seed from"
                )
            mat = np.array([cents[c] for c in range(r["k"])], dtype=np.float64).reshape(r["k"], r["dims"])
            states.append(RunState(r["run_id"], r["set_id"], r["k"], int(r["cap"]), r["dims"], mat))
        return states

    def _packed(self, sets: set[int]) -> DataFrame:
        """The points of at least these sets, packed by :func:`pack_points` and cached.

        The blocks are dealt out in turn: sets differ in how many runs they have, so tasks that
        held whole sets would wait for the one with the most runs.
        """
        if not sets <= self._packed_sets:
            self._packed_sets |= sets
            self._packed_points = (
                self.points.filter(F.col("set_id").isin(sorted(self._packed_sets)))
                .select("set_id", "features")
                .mapInArrow(pack_points, PACKED_DDL)
                .repartition(self.num_partitions)
                .persist()
            )
            self._cached.append(self._packed_points)
        return self._packed_points

    @staticmethod
    def _alike(states: list[RunState]) -> list[list[RunState]]:
        """Active runs of one set with equal centroids, now and before: they go the same way."""
        alike: dict[tuple, list[RunState]] = {}
        for s in states:
            if s.active:
                previous = None if s.previous is None else s.previous.tobytes()
                key = s.set_id, s.k, s.centroids.tobytes(), previous, s.scatter is None
                alike.setdefault(key, []).append(s)
        return list(alike.values())

    def proceed(self, states: list[RunState], most: int | None = None) -> int:
        """Bring the active runs forward, in place, by up to ``most`` iterations; returns how many were made.

        Runs that are settling wait for the others, then make many iterations in one Spark job.
        """
        active = [s for s in states if s.active]
        early = [s for s in active if not s.settling()]
        if early:
            self.iterate(early)
            return 1
        before = [s.t for s in active]
        self.iterate_near(active, most)
        made = max(s.t - t for s, t in zip(active, before))
        if not made:
            self.iterate(active)
        return max(made, 1)

    def iterate_near(self, states: list[RunState], most: int | None = None) -> None:
        """Iterate every active state, in place, with the points near a border between its clusters.

        One task per run holds these points, at most about ``BORDER_POINTS``, and goes on until the
        run ends, has made ``most`` iterations or leaves the range in which only they can change.
        """
        alike = self._alike(states)
        caps = [min(s.cap for s in same) for same in alike]
        ahead = {
            same[0].run_id: replace(
                same[0], history=[], inertia=[], cap=cap if most is None else min(cap, same[0].t + most)
            )
            for same, cap in zip(alike, caps)
        }
        model = model_of(ahead.values())
        runs = self.spark.sparkContext.broadcast(ahead)

        def go_on(rows: pd.DataFrame) -> pd.DataFrame:
            run = replace(runs.value[int(rows["run_id"].iloc[0])], history=[], inertia=[])
            rows = rows.sort_values(["part", "block"])
            x = [np.frombuffer(c, np.float64).reshape(run.dims, n).T for c, n in zip(rows["coordinates"], rows["n"])]
            run.advance_near(np.concatenate(x), rows["reach"].min())
            return pd.DataFrame([run.to_row()])

        near = scan_sets(self._packed(set(model)), model, border_points, BORDER_DDL)
        # A number of tasks by runs, not by bytes: each has many iterations to make.
        near = near.repartition(4 * min(len(alike), self.num_partitions), "run_id")
        found = near.groupBy("run_id").applyInPandas(go_on, STATE_SCHEMA)
        reached = {r["run_id"]: RunState.from_row(r.asDict()) for r in found.collect()}
        runs.destroy()
        for same in alike:
            for run in same:
                run.follow(reached[same[0].run_id])

    def iterate(self, states: list[RunState]) -> None:
        """Run one Lloyd iteration for every active state, in place.  Of runs alike only the first is computed."""
        alike = self._alike(states)
        if not alike:
            return
        active = [same[0] for same in alike]
        model = model_of(active)
        bc = self.spark.sparkContext.broadcast(model)
        width = max(s.dims + (s.scatter is not None) for s in active)

        def kernel(batches):
            yield from iteration_partials(batches, bc.value, packed_matrices)

        partial = self._packed(set(model)).filter(F.col("set_id").isin(sorted(model))).mapInArrow(kernel, ddl_of(STATS_SCHEMA))
        bound = self.num_partitions * sum(s.k for s in active)
        if bound <= self.max_partial_rows:
            merged = _merge_partials(partial.toArrow())
        else:
            stats = partial.groupBy("run_id", "cluster_id").agg(
                F.sum("n").alias("n"),
                F.sum("changes").alias("changes"),
                F.sum("inertia").alias("inertia"),
                *array_sums("sums", width),
            ).select(
                "run_id", "cluster_id", "n", "changes", "inertia", gather_sums(width, F.lit(width)).alias("sums")
            )
            merged = {}
            for r in stats.collect():
                merged.setdefault(r["run_id"], []).append(
                    (r["cluster_id"], r["n"], r["changes"], r["inertia"], r["sums"])
                )
        bc.destroy()
        inexact = []
        for same in alike:
            found = sorted(merged.get(same[0].run_id, []), key=lambda r: r[0])
            inexact += [run for run in same if not run.advance(found)]
        self.iterate(inexact)

    def fit(
        self,
        runs: DataFrame,
        state_dir: str | None = None,
        stop_after: int | None = None,
        seeds: DataFrame | None = None,
    ) -> FitResult | None:
        """Fit every run of ``runs`` (run_id, set_id, k, max_iter, dims).

        ``seeds`` (run_id, cluster_id, centroid) gives the first centroids of clusters 0..k-1;
        without it a run starts from the first k points of its set.

        Runs are fitted group by group; the final states of a group are written
        under ``state_dir`` (or a fresh folder in the checkpoint folder) as soon
        as the group ends, so the driver holds one group at a time.  With
        ``state_dir`` the state of the group in progress (centroids, iteration
        number, history) is also written after every iteration, and a later call
        skips finished groups and resumes the current one from its latest written
        iteration.  ``stop_after`` ends the call after that many iterations
        (returning None if some run is unfinished), as a stopped job would.
        """
        work = (state_dir or work_dir(self.spark, "lloyd")).rstrip("/")
        meta = self._meta(runs)
        if not meta:
            return FitResult(self.spark, self.points, None, self.extras)
        groups = self._groups(meta)
        done = 0
        for g, group in enumerate(groups):
            result = f"{work}/results/group={g}"
            if fs.exists(f"{result}/_SUCCESS"):
                continue
            steps = f"{work}/steps/group={g}"
            self._packed({r["set_id"] for r in meta})
            states = self._load_state(steps) if state_dir is not None else None
            if states is None:
                if seeds is None:
                    kmax = max(r["k"] for r in meta)
                    seeds = reliable(first_k(self.points, runs, kmax), self.spark)
                    self._cached.append(seeds)
                states = self._seed_states(seeds, group)
                if state_dir is not None:
                    self._save_state(steps, states)
            while any(s.active for s in states):
                if stop_after is not None and done >= stop_after:
                    return None
                done += self.proceed(states, None if stop_after is None else stop_after - done)
                if state_dir is not None:
                    self._save_state(steps, states)
            rows = [s.to_row() for s in states]
            self.spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(result)
        return FitResult(self.spark, self.points, f"{work}/results", self.extras)

    def _save_state(self, state_dir: str, states: list[RunState]) -> None:
        rows = [s.to_row() for s in states]
        step = sum(s.t for s in states)
        path = f"{state_dir.rstrip('/')}/step={step:09d}"
        self.spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)

    def _load_state(self, state_dir: str) -> list[RunState] | None:
        if not fs.exists(state_dir):
            return None
        schema = T.StructType(STATE_SCHEMA.fields + [T.StructField("step", T.LongType())])
        saved = self.spark.read.schema(schema).parquet(state_dir)
        latest = saved.agg(F.max("step")).first()[0]
        if latest is None:
            return None
        rows = saved.filter(F.col("step") == latest).collect()
        return [RunState.from_row(r.asDict()) for r in rows]
