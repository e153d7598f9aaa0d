"""Session settings and the shared storage locations jobs write to.

Stored tables go under the session's warehouse directory
(``spark.sql.warehouse.dir``), which on a cluster is shared storage. Lineage
cuts use the checkpoint directory the cluster names in ``spark.checkpoint.dir``;
a directory is chosen only when the session has none, as in local runs.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

STORE_NAME = "ledgerline"

# Version of the stored-table layout. Restartable jobs resume from what they
# stored before; raising this starts them afresh when stored formats change.
STORE_FORMAT = 6


def local_session(cores: int = 8, app_name: str = "ledgerline", warehouse_dir: str | None = None) -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = SparkSession.builder
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of this package's stored tables inside the session warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir") or "spark-warehouse"
    return posixpath.join(warehouse.rstrip("/"), STORE_NAME)


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Stored-table folder for one input data directory.

    Outputs of different inputs never overwrite each other: the folder name
    carries the input folder's name and a short hash of its full path.
    """
    name = posixpath.basename(data_dir.rstrip("/")) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return posixpath.join(warehouse_root(spark), f"v{STORE_FORMAT}", f"{name}-{digest}")


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint directory, choosing one under the warehouse only if unset.

    Remote clients have no SparkContext; the server's own setting applies there.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # remote sessions manage their checkpoint folder on the server
        return None
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or posixpath.join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the session's checkpoint directory, which driver and executors share."""
    root = ensure_checkpoint_dir(spark) or posixpath.join(warehouse_root(spark), "_checkpoints")
    return posixpath.join(root.rstrip("/"), f"{purpose}-{uuid.uuid4().hex}")


# Folders of tables stored on the way to a result, see :func:`stored_result`.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the shared checkpoint directory and read back.

    Cuts the lineage like ``checkpoint()`` and survives lost executors, but
    computes ``df`` only once, keeps columns compressed and tells Spark the real
    size, on which it bases the choice of joins.
    """
    path = shared_folder(df.sparkSession, "table")
    if (steps := _steps.get()) is not None:
        steps.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_result(build: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``build``, stored; tables that it stored on the way are then removed."""
    outer = _steps.set([])
    try:
        result = build()
        steps = _steps.get()
    finally:
        _steps.reset(outer)
    kept = stored(result)
    for path in steps:
        _remove(result.sparkSession, path)
    return kept


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process made. Remote sessions can't, and leave it to the cluster's clean-up."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)
