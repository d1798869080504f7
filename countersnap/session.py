"""Session construction and the shared working folder used by writing jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job of this package relies on. Instants are stored as UTC; Parquet
# timestamps are written as INT64 micros so row-group statistics can serve day ranges.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# For jobs that sort or group whole snapshot rows. In memory they take up some thirty times more room
# than in Parquet files: with Spark's own 128 MB a task would spill gigabytes to disk.
SMALL_READS = {"spark.sql.files.maxPartitionBytes": "16m"}


def object_store_settings(endpoint: str, region: str | None = None, path_style: bool = True) -> dict[str, str]:
    """Hadoop S3A settings for an S3-compatible store, so ``s3a://bucket/key`` URIs are read
    and written by the executors directly (credentials come from the usual providers)."""
    conf = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
    }
    if region:
        conf["spark.hadoop.fs.s3a.endpoint.region"] = region
    return conf


def build_session(
    app_name: str = "countersnap",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    object_store: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the package defaults. On a cluster, leave ``master`` unset.

    ``object_store`` takes :func:`object_store_settings` arguments (``endpoint``,
    ``region``, ``path_style``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if object_store:
        conf.update(object_store_settings(**object_store))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Let the session have other settings for the jobs that run inside the ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is taken from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh folder of its own, which
    then becomes its checkpoint folder too; a cluster session without it is an error,
    because a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: writing jobs need a shared folder on a cluster"
        )
    root = tempfile.mkdtemp(prefix="countersnap-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
