"""Session helpers: the shared checkpoint folder and per-job work folders.

Jobs cut lineage with ``DataFrame.checkpoint()`` or by writing tables under the
folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage.  The setting is read from the session; only a local session with no
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_MAX_ITER = 100


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kforge-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a shared folder before running kforge jobs"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root for one job's written tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/kforge-work/{name}-{uuid.uuid4().hex[:12]}"


def reliable(df, spark: SparkSession | None = None):
    """Checkpoint ``df`` to the shared folder (surviving executor loss) and cache it."""
    spark = spark or df.sparkSession
    checkpoint_root(spark)
    return df.checkpoint(eager=True).persist()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``kforge`` importable in Python workers (once per SparkContext).

    Jobs that run NumPy kernels inside tasks need the package on the executors;
    it is zipped from the driver's copy and added with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="kforge-pkg-"), "kforge.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(key)
