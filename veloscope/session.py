"""Session helpers: table paths, storage folders and the run timestamp."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "veloscope.output.dir"
RUN_TS_CONF = "veloscope.run_ts"


def build_session(app_name: str = "veloscope", master: str | None = None,
                  shuffle_partitions: int = 8, driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the jobs are written for (UTC, AQE, no UI).

    ``driver_memory`` only matters in local mode, where the driver JVM runs the tasks.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop), a fresh
    folder is made and set; on a cluster the setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="veloscope-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def storage_root(spark: SparkSession) -> str:
    """Base folder for stored layers and summaries: ``veloscope.output.dir`` or the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return os.path.join(_strip_scheme(checkpoint_dir(spark)), "veloscope-store")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder of its own for one run of a job, under the storage root."""
    return os.path.join(storage_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def run_timestamp(spark: SparkSession, run_ts: _dt.datetime | str | None = None) -> _dt.datetime:
    """The run's timestamp: the argument, else ``veloscope.run_ts``, else now (to the minute)."""
    value = run_ts if run_ts is not None else spark.conf.get(RUN_TS_CONF, None)
    if value is None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        return now.replace(second=0, microsecond=0)
    if isinstance(value, str):
        return _dt.datetime.fromisoformat(value)
    return value


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


class Scratch:
    """Intermediate tables of one job, stored as Parquet under the cluster's shared folder.

    A stored table cuts the lineage, is computed once and survives the loss of executors.
    ``drop`` deletes a table as soon as nothing reads it any more; what a lazily evaluated
    result still needs is deleted when the driver's JVM ends.
    """

    def __init__(self, spark: SparkSession, label: str = "job"):
        self._spark = spark
        self._root = os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")
        self._tables = 0
        folder = self._path(self._root)
        self._files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._files.mkdirs(folder)
        self._files.deleteOnExit(folder)

    def _path(self, path: str):
        return self._spark._jvm.org.apache.hadoop.fs.Path(path)

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return it read back."""
        self._tables += 1
        path = os.path.join(self._root, f"table-{self._tables}")
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        stored.scratch_path = path
        return stored

    def drop(self, *stored: DataFrame) -> None:
        """Delete tables that ``save`` of this object returned."""
        for df in stored:
            self._files.delete(self._path(df.scratch_path), True)

    def drop_all(self) -> None:
        """Delete every table of this object; for jobs whose result no longer reads them."""
        self._files.delete(self._path(self._root), True)


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return it read back.

    This cuts the lineage like a reliable checkpoint, computes the rows once (an eager
    ``checkpoint`` runs its plan twice unless cached), and survives the loss of executors.
    The files are deleted when the driver's JVM ends.
    """
    return Scratch(df.sparkSession, label).save(df)
