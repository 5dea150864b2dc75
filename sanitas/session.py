"""Session construction and the shared working folder.

Jobs that write tables, stage outputs or stream state put them under one shared root:

1. the ``sanitas.output.dir`` setting when present;
2. otherwise the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder already set
   on the SparkContext);
3. otherwise, only for a local-mode session, a fresh folder under the system temp
   directory.

On a cluster without either setting the jobs refuse to run rather than write to a
machine-local folder that other executors cannot see.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "sanitas.output.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "sanitas",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        try:
            value = spark.sparkContext.getConf().get(key, None)
        except Exception:
            value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder under which jobs keep their tables, stage outputs and stream state."""
    root = _conf(spark, OUTPUT_DIR_KEY)
    if root:
        return root.rstrip("/")
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        root = root.rstrip("/") + "/sanitas"
        spark.conf.set(OUTPUT_DIR_KEY, root)
        return root
    master = _conf(spark, "spark.master") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir (or sanitas.output.dir) to a shared folder; "
            "jobs will not write to a machine-local folder on a cluster.")
    root = tempfile.mkdtemp(prefix="sanitas-")
    spark.conf.set(OUTPUT_DIR_KEY, root)
    return root


def stable_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder a job keeps its outputs for one input in, the same on every rerun, so
    that a rerun can replace (or deliberately keep) what an earlier run wrote."""
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/{purpose}/input-{digest}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, never used folder under the working root for one run of one job."""
    return f"{work_root(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared working folder and return a DataFrame
    reading it.

    Used at fan-out points and between iterations: the result is computed once (a
    checkpoint would compute it a second time to write it), later readers prune columns,
    plans stay small, and a lost executor recomputes from the written table.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
