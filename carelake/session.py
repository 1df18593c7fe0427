"""Spark session settings and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI arithmetic (a bad cast fails instead of
# silently giving NULL), UTC wall-clock time, adaptive execution so shuffle
# partition counts, broadcast conversion and skewed joins are re-planned from
# the sizes actually seen at run time.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Largest estimated (plan time) or measured (adaptive) side broadcast in a
    # join; anything larger is shuffled and sort-merge joined.
    "spark.sql.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.parquet.filterPushdown": "true",
    # Python workers hold several copies of a batch; long texts would make
    # batches of the default size (64 MB) too large for them.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16MB",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the job settings.

    On a cluster the master and shuffle partition count come from the
    submitter; pass a shuffle partition count near total cores times two to
    three so each task holds a few hundred MB at most.
    """
    builder = SparkSession.builder.master(master).appName("carelake")
    conf = dict(JOB_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime-changeable job settings to an existing session."""
    for key, value in JOB_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a running session
            pass


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The location comes from ``spark.checkpoint.dir``; it must be visible to
    every executor, so job scratch data, checkpoints and stream state live
    there rather than on a machine-local disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        # The warehouse folder is shared by every executor as well.
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_carelake_work"
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, setting ``default`` only when none is set."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        spark.conf.set("spark.checkpoint.dir", default)
        current = default
    spark.sparkContext.setCheckpointDir(current)
    return current


def ensure_reliable_checkpoints(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write to the shared checkpoint folder.

    Uses ``spark.checkpoint.dir`` when the session names one, else the
    folder the context already has, else a folder under the (shared)
    warehouse directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None) or (
        spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_carelake_checkpoints")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For a narrow intermediate that a plan reads several times (an aggregate
    joined back to its own rows): without it every read recomputes the
    whole upstream plan.
    """
    ensure_reliable_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared job folder and read it back.

    Later steps neither compute it again nor depend on the executors that
    did, and joins are planned with its true size.  For wide rows this takes a
    fraction of the space of a checkpoint, and readers skip unused columns.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
