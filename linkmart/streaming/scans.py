"""Ticket-scan stream: deduplicate scans, set late scans aside, and maintain
per-concert and per-hour counts, surviving stops and restarts.

The stream is read from a folder of scan files arriving in ``received_at`` order.
A scan is one ``scan_id``, taken with its earliest ``received_at`` (exact repeats and
later re-sends are dropped, even across micro-batches).

How it runs:

1. A stateful streaming aggregation by ``scan_id`` (update mode) keeps, in the state
   store (RocksDB, on disk), the scan's payload, its earliest ``received_at`` and the timestamps of the
   first and the latest micro-batch that touched it. Work per micro-batch is
   proportional to the batch, not to the history.
2. ``foreachBatch`` keeps the scans first seen in this batch (first timestamp equal
   to latest) and writes them to the deduplicated scan log, partitioned by lateness:
   ``late=true`` (earliest arrival more than ``late_after_hours`` after the scan) is the
   side output of late scans, ``late=false`` the scans that count. Per-batch partial
   counts per scan hour are added for on-time scans.
3. Each batch's outputs go to a fresh attempt folder and are committed by one marker
   per batch id. A replayed batch (after a stop or failure; Spark replays it with the
   same data, state and batch timestamp) finds its marker and writes nothing twice.

Final results are batch reads of the committed logs: partial counts are reduced once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkmart.session import HadoopFS, new_run_id
from linkmart.sources.tables import SCHEMAS

SCAN_SCHEMA: T.StructType = SCHEMAS["attendances"]
PAYLOAD = ["client", "performer", "event_date", "scanned_at"]
# A scan is late when its earliest arrival is more than this many hours after the scan.
LATE_AFTER_HOURS = 48
OUTPUTS = ("scans", "hourly_partials")
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session names another non-default one.

    Exact de-duplication keeps every scan_id seen so far; RocksDB holds that state on
    executor disk and snapshots it to the checkpoint, instead of in executor memory.
    A restarted query keeps the provider recorded in its checkpoint.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, "") or ""
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def read_scan_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Scan files under ``source`` as a stream, oldest file first, all that are there at once
    unless ``files_per_batch`` says otherwise."""
    reader = spark.readStream.schema(SCAN_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def earliest_arrivals(scans: DataFrame) -> DataFrame:
    """Streaming aggregation: per scan_id, the payload, earliest arrival, and the
    first and latest micro-batch timestamps that saw it."""
    # In a streaming query the current timestamp is the micro-batch's timestamp, kept
    # in the offset log, so a replayed batch sees the same value.
    stamped = scans.withColumn("__batch_ts", F.current_timestamp())
    return stamped.groupBy("scan_id").agg(
        F.min_by(F.struct(*PAYLOAD), F.col("received_at")).alias("__p"),
        F.min("received_at").alias("received_at"),
        F.min("__batch_ts").alias("__first_batch"),
        F.max("__batch_ts").alias("__last_batch"),
    )


def delay_hours() -> F.Column:
    """Hours from scan to arrival, as a fraction (wall-clock timestamps, no zone)."""
    return F.timestamp_diff("MICROSECOND", F.col("scanned_at"), F.col("received_at")) / F.lit(3_600_000_000.0)


class ScanLog:
    """Committed per-batch outputs under ``root``: ``<output>/batch=<id>-<attempt>``
    folders, and ``_commits/<id>`` markers naming the committed attempt."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.fs = HadoopFS(spark, self.root)

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:020d}"

    def committed(self, batch_id: int) -> bool:
        return self.fs.exists(self._marker(batch_id))

    def commit(self, batch_id: int, attempt: str) -> None:
        self.fs.mkdirs(f"{self.root}/_commits")
        self.fs.write_text(self._marker(batch_id), attempt)

    def attempts(self) -> list[str]:
        return [self.fs.read_text(f"{self.root}/_commits/{m}") for m in self.fs.list_names(f"{self.root}/_commits")]

    def read(self, output: str, schema: T.StructType) -> DataFrame:
        """Rows of ``output`` over all committed batches (``output`` may name a
        partition folder such as ``scans/late=true``)."""
        paths = [f"{a}/{output}" for a in self.attempts() if self.fs.exists(f"{a}/{output}")]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


SCANS_OUT = T.StructType([T.StructField("scan_id", T.LongType())] + [SCAN_SCHEMA[c] for c in PAYLOAD] + [SCAN_SCHEMA["received_at"]])
HOURLY_PARTIAL = T.StructType([T.StructField("window_start", T.TimestampNTZType()), T.StructField("n", T.LongType())])


def batch_writer(
    log: ScanLog, late_after_hours: float = LATE_AFTER_HOURS, fail_on: Callable[[int], bool] | None = None
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function writing one micro-batch's outputs idempotently.

    ``fail_on(batch_id)`` may raise to simulate a crash after the batch's files are
    written but before they are committed.
    """

    def write(updated: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        attempt = f"{log.root}/batch={batch_id:020d}-{new_run_id()}"
        new = updated.filter(F.col("__first_batch") == F.col("__last_batch")).select(
            "scan_id", *[F.col(f"__p.{c}").alias(c) for c in PAYLOAD], "received_at"
        )
        new = new.withColumn("late", delay_hours() > F.lit(float(late_after_hours))).persist()
        try:
            new.write.mode("errorifexists").partitionBy("late").parquet(f"{attempt}/scans")
            new.filter(~F.col("late")).groupBy(F.window("scanned_at", "1 hour").start.alias("window_start")).agg(
                F.count(F.lit(1)).alias("n")
            ).write.mode("errorifexists").parquet(f"{attempt}/hourly_partials")
        finally:
            new.unpersist()
        if fail_on is not None and fail_on(batch_id):
            raise RuntimeError(f"simulated failure after writing batch {batch_id}")
        log.commit(batch_id, attempt)

    return write


def run_scan_stream(
    spark: SparkSession,
    source: str,
    out_root: str,
    files_per_batch: int | None = None,
    late_after_hours: float = LATE_AFTER_HOURS,
    fail_on: Callable[[int], bool] | None = None,
) -> ScanLog:
    """Process every file now under ``source`` (trigger ``availableNow``) with the
    checkpoint at ``out_root/_checkpoint``; rerunning continues where it stopped."""
    log = ScanLog(spark, f"{out_root}/log")
    keep_state_on_disk(spark)
    query = (
        earliest_arrivals(read_scan_stream(spark, source, files_per_batch))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_root}/_checkpoint")
        .foreachBatch(batch_writer(log, late_after_hours, fail_on))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log


def deduplicated_scans(log: ScanLog) -> DataFrame:
    """Every scan once, with its earliest arrival."""
    return log.read("scans/late=false", SCANS_OUT).unionByName(log.read("scans/late=true", SCANS_OUT))


def late_scans(log: ScanLog) -> DataFrame:
    """Scans that arrived too late to count, with their delay in hours."""
    return log.read("scans/late=true", SCANS_OUT).select(
        "scan_id", "performer", "event_date", "scanned_at", "received_at", delay_hours().alias("delay_hours")
    )


def concert_counts(log: ScanLog) -> DataFrame:
    """On-time scans and distinct clients per (performer, event_date), from the
    on-time part of the scan log (each scan is there once). Counted per (concert,
    client) first, so a hot concert is reduced map-side before the shuffle."""
    per_client = log.read("scans/late=false", SCANS_OUT).groupBy("performer", "event_date", "client").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_client.groupBy("performer", "event_date").agg(
        F.sum("n").cast("long").alias("scans"), F.count(F.lit(1)).alias("fans")
    )


def hourly_counts(log: ScanLog) -> DataFrame:
    """On-time scans per hour window of scan time."""
    return log.read("hourly_partials", HOURLY_PARTIAL).groupBy("window_start").agg(
        F.sum("n").cast("long").alias("scans")
    )
