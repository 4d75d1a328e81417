"""Session helpers: a local session for development and a shared work folder.

Jobs that cut lineage (iterative graph jobs) or write tables (ingest, upsert,
streaming) need a folder every executor can reach.  That folder is the one the
cluster names in ``spark.checkpoint.dir``.  Only when it is unset, which
happens in local development and tests, do we make one ourselves.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs: AQE on, UI off, UTC clock."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("songbook")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from the session (``spark.checkpoint.dir`` or a directory already set
    on the SparkContext).  A local session without one gets a fresh private
    folder; a cluster session without one is an error, because a folder on
    the driver's disk is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_KEY)
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_KEY} to a folder that every executor can reach."
            )
        configured = tempfile.mkdtemp(prefix="songbook-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "songbook", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The table is worked out once however often it is used, and what follows
    does not depend on executors that may be lost.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of its own filesystem and not of the driver's disk."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder on its own filesystem; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)
    return [status.getPath().getName() for status in found]


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within its filesystem, making the target's parent first."""
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    files = old.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(new.getParent())
    if not files.rename(old, new):
        raise OSError(f"Could not move {source} to {target}")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Task functions that keep a cache between tasks must be imported by the
    workers, not pickled with each task.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="songbook-package-"), "songbook.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def ship_by_value(module_name: str) -> None:
    """Send a module's task functions to Python workers by value.

    Functions run by ``mapInPandas`` or pandas UDFs are pickled by module
    reference by default, which needs the package installed on every
    executor.  Registering the module makes its functions travel with the
    task instead; such functions use only numpy, pandas and the standard
    library.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
