"""Session construction and the shared storage folder."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every session of this library relies on: UTC wall clock for the
# feed's timestamps and adaptive execution for runtime re-planning (partition
# coalescing, broadcast decisions on measured sizes, skewed-join splitting).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "huddle", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def pin_utc(spark: SparkSession) -> None:
    """The feed's timestamps and dates are UTC wall-clock values; cut-offs
    such as "midnight UTC three days after game day" need a UTC session clock."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``; a session without one has no
    place that every executor can reach, so this raises instead of falling
    back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and written tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the tables of one job run.

    Every run writes below its own new folder, so no run ever needs to
    remove or overwrite what an earlier run stored.
    """
    return f"{shared_dir(spark)}/huddle/{job}/{uuid.uuid4().hex}"


_SHIPPED: dict[str, str] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Operators that run Python inside tasks (``mapInPandas``,
    ``applyInPandas``, pandas UDFs) call this before building their plan.
    The package is zipped once per process on the driver and added with
    ``addPyFile``, which Spark serves to each executor, as ``--py-files``
    would.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    if "zip" not in _SHIPPED:
        folder = tempfile.mkdtemp(prefix="huddle-package-")
        _SHIPPED["zip"] = shutil.make_archive(f"{folder}/huddle", "zip",
                                              root_dir=package.parent, base_dir=package.name)
    sc.addPyFile(_SHIPPED["zip"])
    _SHIPPED[app] = _SHIPPED["zip"]
