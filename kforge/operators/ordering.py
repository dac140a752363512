"""Positions and running totals within ordered groups, without a window over a whole group.

File formats give meaning to order: the i-th number of a text file, the i-th
line of a result file, the i-th point of a set in ``point_id`` order.  A window
``partitionBy(group).orderBy(...)`` would put a whole group (one large file or a
hot set) into one task.  Instead the rows are range-partitioned on
``(group, order)`` so every partition holds a contiguous slice of the global
order, a per-partition pass computes local running totals, the per-partition
totals (one row per partition and group) are summed into offsets, and each row
adds its partition's offset.  Every step is bounded by a partition's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kforge.session import reliable, ship_package


def _local_totals(group_cols: list[str], weight_cols: list[str]):
    def run(batches):
        pid = TaskContext.get().partitionId()
        prev_key = None
        carry = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = [batch.column(g).to_numpy(zero_copy_only=False) for g in group_cols]
            start = np.zeros(n, dtype=bool)
            start[0] = True
            for k in keys:
                start[1:] |= k[1:] != k[:-1]
            continued = prev_key is not None and all(k[0] == p for k, p in zip(keys, prev_key))
            seg = np.cumsum(start) - 1
            out = []
            new_carry = []
            for wi, w in enumerate(weight_cols):
                vals = batch.column(w).to_numpy(zero_copy_only=False).astype(np.int64)
                csum = np.cumsum(vals)
                seg_start_idx = np.nonzero(start)[0]
                base = np.concatenate([[0], csum])[seg_start_idx]
                excl = csum - vals - base[seg]
                if continued:
                    excl[seg == 0] += carry[wi]
                last_seg = seg[-1]
                tail = csum[-1] - base[last_seg] + (carry[wi] if continued and last_seg == 0 else 0)
                new_carry.append(tail)
                out.append(pa.array(excl, pa.int64()))
            carry = new_carry
            prev_key = [k[-1] for k in keys]
            cols = list(batch.columns) + [pa.array(np.full(n, pid, dtype=np.int32))] + out
            names = list(batch.schema.names) + ["_pid"] + [f"_local_{w}" for w in weight_cols]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return run


def running_offsets(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    weight_cols: list[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_pos_<w>``: the sum of ``w`` over the earlier rows of the same group, in order.

    Group and order columns must be numeric; weights are integers.  With a
    weight of 1 the result is the 0-based position of the row in its group.
    """
    spark = df.sparkSession
    ship_package(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = group_cols + order_cols
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    schema = ranged.schema
    out_ddl = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields]
        + ["_pid int"]
        + [f"_local_{w} bigint" for w in weight_cols]
    )
    local = reliable(ranged.mapInArrow(_local_totals(group_cols, weight_cols), out_ddl), spark)
    totals = local.groupBy("_pid", *group_cols).agg(
        *[F.sum(F.col(w).cast("bigint")).alias(f"_tot_{w}") for w in weight_cols]
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        *group_cols,
        *[F.coalesce(F.sum(f"_tot_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weight_cols],
    )
    joined = local.join(offsets, ["_pid", *group_cols])
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[(F.col(f"_off_{w}") + F.col(f"_local_{w}")).alias(f"_pos_{w}") for w in weight_cols],
    )


def _local_last(group_cols: list[str], value_col: str):
    def run(batches):
        pid = TaskContext.get().partitionId()
        carried_key = carried = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = [batch.column(g).to_numpy(zero_copy_only=False) for g in group_cols]
            values = batch.column(value_col)
            known = values.is_valid().to_numpy(zero_copy_only=False)
            start = np.ones(n, dtype=bool)
            start[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
            # The latest known value, or the start of the group if there is none yet.
            last = np.maximum.accumulate(np.where(known | start, np.arange(n), 0))
            found = values.take(pa.array(last))
            if carried_key == [k[0] for k in keys]:
                before = ~known[last] & (np.cumsum(start) == 1)
                found = pa.array(np.where(before, carried, None), values.type).fill_null(found) if carried is not None else found
            carried_key, carried = [k[-1] for k in keys], found[-1].as_py()
            columns = [*batch.columns, pa.array(np.full(n, pid, dtype=np.int32)), found]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "_pid", "_local"])

    return run


def carried_forward(
    df: DataFrame, group_cols: list[str], order_cols: list[str], value_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``_last_<value>``: the last non-null ``value`` of its group up to and including each row, in order.

    Group columns and the value must be integers.  As in :func:`running_offsets`, a group is spread over
    range partitions; each passes on one value per group.
    """
    spark = df.sparkSession
    ship_package(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = group_cols + order_cols
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    out_ddl = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in ranged.schema.fields] + ["_pid int", "_local bigint"]
    )
    local = reliable(ranged.mapInArrow(_local_last(group_cols, value_col), out_ddl), spark)
    # The greatest position in a partition's slice of a group is its last row.
    ends = local.groupBy("_pid", *group_cols).agg(F.max_by("_local", F.struct(*order_cols)).alias("_end"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    passed = ends.select("_pid", *group_cols, F.last("_end", ignorenulls=True).over(before).alias("_passed"))
    return local.join(passed, ["_pid", *group_cols]).select(
        *[F.col(f"`{c}`") for c in df.columns], F.coalesce("_local", "_passed").alias(f"_last_{value_col}")
    )
