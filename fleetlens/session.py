"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Session for a single machine: AQE on, UTC, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("fleetlens")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


_local_dirs: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Durable tables, stream checkpoints and lineage cuts go below it.  On a
    local master with the setting unset, one fresh folder per application is
    made, so that single-machine runs work; a cluster must name one.
    """
    value = spark.conf.get(_CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if value:
        root = value.rstrip("/")
    else:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder all executors share")
        root = _local_dirs.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="fleetlens-")
            _local_dirs[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/lineage")
    return root
