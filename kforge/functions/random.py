"""Repeatable random draws as column expressions.

``randn(seed)`` depends on the partitioning, so generated tables would change
with the cluster.  Here every draw is a pure function of ``(seed, stream, id,
dim)``: Spark's ``xxhash64`` of those four longs, whose top 53 bits give a
uniform value in (0, 1).  Normal draws use the Box-Muller transform of two
uniform draws from sibling streams.  Everything stays in generated JVM code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_53 = float(2**53)


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def uniform(seed: int, stream: int, ident, dim) -> Column:
    """Uniform draw in (0, 1) keyed by (seed, stream, id, dim)."""
    h = F.xxhash64(
        F.lit(int(seed)).cast("bigint"),
        F.lit(int(stream)).cast("bigint"),
        _as_col(ident).cast("bigint"),
        _as_col(dim).cast("bigint"),
    )
    top = F.shiftrightunsigned(h, 11)
    return (top.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_53)


def normal(seed: int, stream: int, ident, dim) -> Column:
    """Standard normal draw keyed by (seed, stream, id, dim), by Box-Muller."""
    u1 = uniform(seed, 2 * stream, ident, dim)
    u2 = uniform(seed, 2 * stream + 1, ident, dim)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def uniform_range(seed: int, stream: int, ident, dim, lo: float, hi: float) -> Column:
    """Uniform draw in [lo, hi)."""
    return F.lit(float(lo)) + F.lit(float(hi - lo)) * uniform(seed, stream, ident, dim)
