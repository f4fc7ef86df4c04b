"""Session settings and the shared folder for state tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings the jobs are tuned for; a cluster may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    # drop checkpoints that nothing refers to any more
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # streaming state (distinct users per open window) lives off-heap in
    # RocksDB and is checkpointed incrementally
    STATE_PROVIDER: ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "metricwatch", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, also in a session that was built without
    ``RECOMMENDED_CONF``; timers need it.  A stream copies the settings as it starts."""
    before = spark.conf.get(STATE_PROVIDER, None)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_PROVIDER)
        else:
            spark.conf.set(STATE_PROVIDER, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    State tables (outbox, series history, stream checkpoints) live below it,
    so they survive the loss of any executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = ensure_checkpoint_dir(spark)
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/metricwatch/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``checkpoint()`` has a reliable folder.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Only a local
    session without it gets a fresh folder of its own; on a cluster an unset
    folder is an error, since a machine-local folder would not survive the
    loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="metricwatch-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir()


def materialize(df):
    """Write a small, reused intermediate (aggregated series, bands) to the
    checkpoint folder and cut its lineage, so later passes read it instead of
    recomputing it from the events; safe against executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    # without a cached copy the checkpoint write would compute ``df`` again
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
