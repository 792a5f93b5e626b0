"""Session helpers: recommended settings and a shared checkpoint folder.

The library never creates a session on its own inside a job; callers pass the
session they run on.  ``build_session`` is a convenience for scripts and
tests, and ``ensure_checkpoint_dir`` makes ``DataFrame.checkpoint`` usable
while respecting a cluster-wide ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the jobs in this package at any scale: adaptive
# execution (partition coalescing, skew-join splitting, runtime broadcast
# decisions) and Arrow transfer for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "dropwise",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting it from the session config.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    is.  Only a local session without that setting gets a fresh temporary
    folder, so tests and laptop runs work without configuration.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dropwise-ckpt-"))
    return sc.getCheckpointDir()


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used where a plan must not be re-evaluated differently (sampled range
    bounds, generated ids) or where iterative plans would grow without bound.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark, label: str) -> str:
    """A new path below the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def write_table(df, label: str):
    """Write ``df`` as Parquet to shared storage and return the stored rows.

    The stored table survives lost executors, is never computed twice, and has
    a known size, so later joins on it can be split or broadcast by Spark.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value(module_name: str) -> None:
    """Serialise functions of ``module_name`` by value for Python workers.

    Pandas steps reference functions of this package; shipping them by value
    keeps jobs working where executors do not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
