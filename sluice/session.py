"""Session settings and the shared working folder.

All jobs run with UTC session time, ANSI semantics and adaptive query execution. Jobs that
publish tables, keep ledgers or cut lineage write under the folder the cluster names in
``spark.checkpoint.dir``; a job never invents a machine-local folder for that.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sluice", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Pin the SQL settings that results depend on (time zone, ANSI)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    return root.rstrip("/") if root else None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir`` when the cluster names one,
    else a folder inside the session's warehouse location (shared storage on a cluster)."""
    root = _configured_dir(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_sluice_state"
    return root


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or set ``fallback`` when none is configured."""
    root = _configured_dir(spark)
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        root = _configured_dir(spark)
    return root


def stage_table(df, folder: str):
    """Write ``df`` as Parquet into ``folder`` (inside a run folder) and read it back: a written
    table that cuts the lineage and survives the loss of the executors that computed it."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/sluice/{job}/{uuid.uuid4().hex}"


class RunFolder:
    """The intermediate tables of one run, in a folder of their own under the shared checkpoint folder.

    ``keep`` writes a DataFrame once and reads it back, which cuts its lineage and survives lost
    executors. ``drop`` removes a table that nothing reads any more; what is left when the program
    ends is removed then, since results returned to the caller may still read it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = new_run_dir(spark, job)
        self._made: list[str] = []
        atexit.register(self.close)

    def folder(self) -> str:
        """A new folder of this run for a table in a layout of its own."""
        self._made.append(f"{self.path}/{len(self._made)}")
        return self._made[-1]

    def keep(self, df):
        return stage_table(df, self.folder())

    def drop(self, *tables) -> None:
        for table in tables:
            for folder in {f.rsplit("/", 1)[0] for f in table.inputFiles()}:
                if any(folder.endswith(made) or made.endswith(folder.split(":", 1)[-1]) for made in self._made):
                    self._remove(folder)

    def close(self) -> None:
        if self._made and self.spark.sparkContext._jsc is not None:
            self._remove(self.path)

    def _remove(self, folder: str) -> None:
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
