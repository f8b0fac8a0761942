"""Choosing one capture per server, and deduplicating repeated pulls.

Snapshot tables hold many captures per server.  A batch job looks at one of
them per server: the latest, or the latest at or before an instant.  The
choice is a per-server aggregate (one row per server, so a small broadcast
side) followed by a semi-join; the large side is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_server(side: DataFrame) -> DataFrame:
    """Mark a side of at most one row per server for broadcast.  Its size is
    bounded by the number of servers in the fleet, not by the data."""
    return F.broadcast(side)


def capture_list(snapshots: DataFrame) -> DataFrame:
    """Distinct (instance_id, captured_at) of a snapshot table."""
    return snapshots.select("instance_id", "captured_at").distinct()


def chosen_captures(captures: DataFrame, as_of=None) -> DataFrame:
    """Per server, the latest capture at or before ``as_of`` (all when None)."""
    if as_of is not None:
        captures = captures.filter(F.col("captured_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return captures.groupBy("instance_id").agg(F.max("captured_at").alias("captured_at"))


def latest(snapshots: DataFrame, as_of=None, captures: DataFrame | None = None) -> DataFrame:
    """Rows of each server's chosen capture.

    ``captures`` lists the captures taken (default: those present in
    ``snapshots``), so an empty capture does not bring back older rows.
    """
    chosen = chosen_captures(captures if captures is not None else snapshots, as_of)
    return snapshots.join(per_server(chosen), ["instance_id", "captured_at"], "left_semi")


def server_now(snapshots: DataFrame, as_of=None) -> DataFrame:
    """(instance_id, as_of): the instant each server's report is taken at.

    With ``as_of`` given it is that instant for every server that has a
    capture by then; otherwise each server's latest capture time.
    """
    chosen = chosen_captures(snapshots, as_of)
    if as_of is None:
        return chosen.withColumnRenamed("captured_at", "as_of")
    return chosen.select("instance_id", F.lit(as_of).cast("timestamp_ntz").alias("as_of"))


def distinct_backups(backups: DataFrame) -> DataFrame:
    """Backup history with each (instance_id, backup_set_id) once.

    Repeated pulls deliver identical copies, so any one of them is the set.
    """
    return backups.dropDuplicates(["instance_id", "backup_set_id"])
