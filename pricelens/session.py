"""Session helpers: a configured local session and a shared work folder.

Jobs that write tables (sinks, ledgers, streams) put them under the folder the
cluster names in ``spark.checkpoint.dir``. Only in local mode, where no such
folder was configured, a private temporary folder is created and registered as
the checkpoint folder, so tests and laptops work without setup.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pricelens") -> SparkSession:
    """A session with the settings the library is tuned for."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads the folder the cluster configured. When none is set and Spark runs
    in local mode, a fresh temporary folder is registered instead; on a
    cluster a missing setting is an error, because machine-local folders are
    not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricelens-ckpt-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used before a result is read by several passes (bounds, then bins), so the
    upstream job is not recomputed and a lost executor does not force a
    recomputation from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand rows to Python tasks in batches of about 2 MB.

    By default a batch has up to 10,000 rows or 64 MB, and a task holds several
    copies of it, so its memory grows with the table. The setting holds for the
    rest of the session; one that the session already has is kept.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "2m")


def ship_library() -> None:
    """Let Python tasks carry this library's code with them.

    Functions handed to ``mapInArrow`` reference library modules; registering
    the package for pickling by value sends that code with each task, so
    executors need no installed copy.
    """
    from pyspark import cloudpickle

    package = sys.modules["pricelens"]
    if not getattr(package, "_shipped", False):
        cloudpickle.register_pickle_by_value(package)
        package._shipped = True
