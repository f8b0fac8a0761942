"""Structured Streaming jobs over polled samples and trace exports.

Every stream reads exported files with the declared schema, keeps its
progress in a checkpoint below the shared folder and writes durable tables,
so a stopped stream resumes without loss or repeats.

Sinks written with ``foreachBatch`` are idempotent per batch: sample tables
skip rows whose identity is already stored (so a replayed batch adds
nothing), and state tables are upserted by key into date partitions (a
replayed batch rewrites the same rows), so they hold one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from fleetlens.sources.schemas import schema_of
from fleetlens.sources.sinks import (
    exists,
    in_partitions_of,
    merge_by_key,
    overwrite_partitions,
    read_stored,
    table_location,
    write_table,
)
from fleetlens.sources.tables import table_path

_EPOCH = "1970-01-01 00:00:00"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def read_stream(spark: SparkSession, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of an exported table.

    A table folder is watched for new part files; a table kept as a single
    file is watched in its folder through a file-name filter."""
    reader = spark.readStream.schema(schema_of(table)).format("parquet")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(root, table)
    if _is_dir(spark, path):
        return reader.load(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).load(folder)


def event_time(c: str) -> Column:
    """A ``timestamp_ntz`` column as an instant (read as UTC) for watermarks."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(c))
    return F.timestamp_micros(micros)


def to_ntz(c: Column) -> Column:
    """An instant back to ``timestamp_ntz`` (UTC wall clock)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(_EPOCH).cast("timestamp_ntz"))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_paths(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    base = table_location(spark, name, root)
    return f"{base}/table", f"{base}/checkpoint"


# --------------------------------------------------------------------------
# sample ingestion


def _append_new_samples(batch: DataFrame, path: str, identity: list[str], partition_col: str) -> None:
    spark = batch.sparkSession
    others = [c for c in batch.columns if c not in identity]
    first = (
        batch.groupBy(*identity)
        .agg(F.min_by(F.struct(*others), F.col("received_at")).alias("_s"))
        .select(*identity, "_s.*")
        .select(*batch.columns)
    )
    if exists(spark, path):
        stored = read_stored(spark, path, first.schema).filter(in_partitions_of(batch, [partition_col]))
        first = first.join(stored.select(*identity), [first[k].eqNullSafe(stored[k]) for k in identity], "left_anti")
    write_table(first, path, [partition_col])


def ingest_samples(
    spark: SparkSession,
    source: DataFrame,
    identity: list[str],
    path: str,
    checkpoint: str,
    partition_col: str = "capture_date",
) -> DataFrame:
    """Append a sample stream to a table partitioned by capture date, keeping
    each sample identity once with its first delivery; late samples are kept."""
    stream = source.withColumn(partition_col, F.to_date("captured_at"))
    query = (
        stream.writeStream.foreachBatch(
            lambda df, _batch_id: _append_new_samples(df, path, identity, partition_col)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_stored(spark, path, stream.schema)


WAIT_IDENTITY = ["instance_id", "captured_at", "waiting_task_address", "blocking_task_address"]
PROFILE_IDENTITY = ["instance_id", "session_id", "request_start_time", "node_id", "thread_id", "captured_at"]
COUNTER_IDENTITY = ["instance_id", "captured_at", "object_name", "counter_name", "instance_name"]

WAIT_INGEST_COLUMNS = [
    "instance_id", "captured_at", "capture_date", "received_at", "session_id", "request_start_time",
    "exec_context_id", "wait_type", "wait_duration_ms", "waiting_task_address", "blocking_task_address",
    "blocking_session_id", "resource_description",
]
PROFILE_INGEST_COLUMNS = [
    "instance_id", "session_id", "request_start_time", "node_id", "thread_id", "captured_at", "received_at",
    "physical_operator_name", "row_count", "elapsed_time_ms", "cpu_time_ms", "logical_read_count",
]
COUNTER_INGEST_COLUMNS = [
    "instance_id", "captured_at", "object_name", "counter_name", "instance_name", "value", "received_at",
]


def wait_sample_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream wait samples into the durable sample table, redeliveries dropped."""
    path, ckpt = stream_paths(spark, "wait_samples", root)
    out = ingest_samples(spark, read_stream(spark, root, "wait_samples"), WAIT_IDENTITY, path, ckpt)
    return out.select(*WAIT_INGEST_COLUMNS)


def profile_sample_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream plan-operator samples into the durable sample table."""
    path, ckpt = stream_paths(spark, "profile_samples", root)
    out = ingest_samples(spark, read_stream(spark, root, "profile_samples"), PROFILE_IDENTITY, path, ckpt)
    return out.select(*PROFILE_INGEST_COLUMNS)


def counter_sample_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream performance-counter samples into the durable sample table."""
    path, ckpt = stream_paths(spark, "counter_samples", root)
    out = ingest_samples(spark, read_stream(spark, root, "counter_samples"), COUNTER_IDENTITY, path, ckpt)
    return out.select(*COUNTER_INGEST_COLUMNS)


def _first_delivery_sql(table: str, identity: list[str], columns: str) -> str:
    keys = ", ".join(identity)
    return f"SELECT DISTINCT ON ({keys}) {columns} FROM {table} ORDER BY {keys}, received_at"


WAIT_SAMPLE_INGEST_SQL = _first_delivery_sql(
    "wait_samples", WAIT_IDENTITY,
    ", ".join(c if c != "capture_date" else "CAST(captured_at AS DATE) AS capture_date" for c in WAIT_INGEST_COLUMNS),
)
PROFILE_SAMPLE_INGEST_SQL = _first_delivery_sql("profile_samples", PROFILE_IDENTITY, ", ".join(PROFILE_INGEST_COLUMNS))
COUNTER_SAMPLE_INGEST_SQL = _first_delivery_sql("counter_samples", COUNTER_IDENTITY, ", ".join(COUNTER_INGEST_COLUMNS))


# --------------------------------------------------------------------------
# state tables upserted by key


STATE_PARTITION = "part_date"


def upsert_batch(batch: DataFrame, path: str, keys: list[str], date_col: str) -> None:
    """Replace the stored rows of the keys in ``batch`` with the batch's rows.

    Rows are partitioned by the date of ``date_col`` (part of the key, so a
    key never moves); only the touched dates are read and rewritten, and a
    replayed batch writes the same rows again."""
    staged = batch.withColumn(STATE_PARTITION, F.to_date(date_col)).persist()
    merge_by_key(batch.sparkSession, staged, path, keys, [STATE_PARTITION])
    staged.unpersist()


def keep_newest(batch: DataFrame, path: str, keys: list[str], date_col: str, newest: Column) -> None:
    """Merge ``batch`` into the table so that each key has its row with the greatest ``newest``.

    The table itself is the stream's memory: it holds for samples of any age and
    order, and a replayed batch changes nothing."""
    staged = batch.withColumn(STATE_PARTITION, F.to_date(date_col)).persist()
    rows = staged
    if exists(batch.sparkSession, path):
        stored = read_stored(batch.sparkSession, path, staged.schema)
        rows = staged.union(stored.filter(in_partitions_of(staged, [STATE_PARTITION])))
    others = [c for c in batch.columns if c not in keys]
    best = rows.groupBy(*keys, STATE_PARTITION).agg(F.max_by(F.struct(*others), newest).alias("_s"))
    overwrite_partitions(best.select(*keys, "_s.*", STATE_PARTITION).select(*staged.columns), path, [STATE_PARTITION])
    staged.unpersist()


def run_keyed_stream(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    checkpoint: str,
    keys: list[str],
    date_col: str,
    mode: str = "update",
    newest: Column | None = None,
) -> DataFrame:
    """Run a stream to its end (``availableNow``) and return its table: one row
    per key, the one emitted last or, with ``newest``, the one where that is greatest."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        if newest is None:
            upsert_batch(batch, path, keys, date_col)
        else:
            keep_newest(batch, path, keys, date_col, newest)

    query = (
        updates.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    if not exists(spark, path):
        return spark.createDataFrame([], updates.schema)
    schema = StructType([*updates.schema.fields, StructField(STATE_PARTITION, DateType())])
    return read_stored(spark, path, schema).drop(STATE_PARTITION)
