"""Session construction and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every runlens job relies on.  Times are computed with explicit UTC
# arithmetic, but a UTC session keeps printed timestamps unambiguous.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "runlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with runlens' defaults.

    ``master`` is only set when given, so the same code runs under
    ``spark-submit`` on a cluster and locally in tests.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage that
    every executor and the driver can reach.  Only a local session without that
    setting (tests, a laptop) gets a fresh private folder, which is then
    recorded in the session so later calls agree.
    """
    conf = spark.sparkContext.getConf()
    configured = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running "
            "jobs that checkpoint or stream")
    folder = tempfile.mkdtemp(prefix="runlens-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


# Folders named by scratch_path in this process: the only ones drop_scratch removes.
_scratch_folders: set[str] = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name below the checkpoint root for one job's state.

    The folder is created by whatever Spark writes there, on the file system
    that Spark resolves the path to.
    """
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _scratch_folders.add(path)
    return path


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``scratch_path`` named earlier in this process."""
    if path not in _scratch_folders:
        raise ValueError(f"not a scratch folder of this process: {path}")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _scratch_folders.discard(path)


def store_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back.

    This cuts the lineage: later steps read the files, also after an executor
    is lost, and never compute ``df`` again.
    """
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make the runlens package importable in executors' Python workers.

    Only jobs with Python functions in tasks (the text operators)
    need this.  The package's modules are zipped once per session on the
    driver and registered with ``addPyFile``, as ``--py-files`` would.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_runlens_shipped", False):
        return
    import runlens

    package_dir = os.path.dirname(os.path.abspath(runlens.__file__))
    parent = os.path.dirname(package_dir)
    handle, archive = tempfile.mkstemp(prefix="runlens-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    sc._runlens_shipped = True
