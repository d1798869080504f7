"""Structured Streaming jobs over landed snapshot files and saved responses.

All of them read a folder of Parquet files as a stream (new files are picked up as they
land, old ones are never skipped for their age), keep their progress and aggregation state
in a checkpoint, and run with ``availableNow``: each run processes what has arrived and
stops, so a scheduler can start them as often as files land. A run stopped at any point is
resumed from its checkpoint by the next one.

Outputs:

* the envelope ingest appends to the landing table through the same idempotent steps as
  the batch ingest, so a replayed micro-batch lands nothing twice;
* the aggregations add the rows that a micro-batch changed to a table of parts (see
  :mod:`countersnap.sinks.parts`); readers take the newest row of each key. A micro-batch therefore
  writes what it touched, not the whole result. No watermark is set: a late file updates the
  old keys it belongs to instead of being dropped, at the price of keeping one state row per key;
* the daily openings have a key for every client and day of the history, too many to keep as
  state. Each micro-batch adds its own earliest snapshots, and readers take the earliest of all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countersnap.operators.report import opening_counters, opening_snapshots
from countersnap.operators.selection import pick_first
from countersnap.operators.snapshots import by_client
from countersnap.schema import SNAPSHOT_SCHEMA, report_columns
from countersnap.session import SMALL_READS, settings
from countersnap.sinks import parts

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("account_ref", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def file_stream(
    spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A folder of Parquet files (any depth) as a stream; old files are never skipped for age."""
    reader = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("maxFileAge", "1000000d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


class RunStopped(Exception):
    """Raised inside a micro-batch to end a bounded run before that batch does any work."""


def run(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    stop_after_batches: int | None = None,
) -> None:
    """Run ``handle`` on every micro-batch until all available input is processed.

    With ``stop_after_batches`` the run ends once that many micro-batches completed: the
    next one stops before doing anything, so its input is planned in the checkpoint but
    not committed, and the next run processes it again (as after a crash).
    """
    completed = [0]

    def guarded(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and completed[0] >= stop_after_batches:
            raise RunStopped(f"bounded run ends before micro-batch {batch_id}")
        handle(batch, batch_id)
        completed[0] += 1

    writer = (
        stream.writeStream.foreachBatch(guarded)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    # A stream keeps the settings it was started with.
    with settings(stream.sparkSession, SMALL_READS):
        query = writer.start()
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if stop_after_batches is None or "RunStopped" not in str(error):
            raise


# So many changes are kept side by side before they are folded into one part.
CHANGES = 32


def change_writer(root: str, keys: Sequence[str], **notes: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that adds the batch's changed rows, one per key, to the table at ``root``.

    A micro-batch that is run again replaces what its first try wrote. ``notes`` go to the table's list.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        numbered = batch.withColumn("change", F.lit(batch_id).cast("long"))
        before = [p for p in parts.listed(spark, root) if int(p["change"]) < batch_id]
        noted = {"change": str(batch_id), "keys": ",".join(keys), **notes}
        parts.commit(spark, root, [*before, parts.write_part(numbered, root, **noted)])
        if len(before) >= CHANGES:
            parts.commit(spark, root, [parts.write_part(newest(spark, root), root, **noted)])

    return handle


def newest(spark: SparkSession, root: str) -> DataFrame:
    """The row of each key that counts, with the number of the micro-batch that wrote it (``change``):
    the newest, or of snapshots the earliest."""
    noted = parts.listed(spark, root)[0]
    if "sources" in noted:
        return opening_snapshots(parts.read(spark, root))
    return pick_first(parts.read(spark, root), noted["keys"].split(","), [F.col("change").desc()])


def ingest_stream(
    spark: SparkSession,
    source: str,
    landing_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    stop_after_batches: int | None = None,
) -> None:
    """Land saved responses as their files arrive; late responses are landed, never dropped."""
    from countersnap.plans.envelopes import ingest

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest(batch.sparkSession, batch, landing_root)

    stream = file_stream(spark, source, ENVELOPE_SCHEMA, files_per_batch)
    run(stream, handle, checkpoint, "append", stop_after_batches)


def batch_counts_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    stop_after_batches: int | None = None,
) -> None:
    """Rows per landing key, first and last landing time, smallest batch instant."""
    rows = file_stream(spark, source, SNAPSHOT_SCHEMA, files_per_batch)
    counts = rows.groupBy("landing_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.min("ingestion_ts").alias("ingestion_ts"),
    )
    run(counts, change_writer(root, ["landing_key"]), checkpoint, "update", stop_after_batches)


def latest_state_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    stop_after_batches: int | None = None,
) -> None:
    """Each account's row with the latest instant, whatever order the rows arrive in."""
    rows = file_stream(spark, source, SNAPSHOT_SCHEMA, files_per_batch).where(
        F.col("clientAccount.id").isNotNull() & F.col("ingestion_ts").isNotNull()
    )
    latest = rows.groupBy(F.col("clientAccount.id").alias("account_id")).agg(
        F.max(
            F.struct(
                F.col("ingestion_ts").alias("ingested_at"),
                F.col("clientAccount.tradeName").alias("trade_name"),
                F.col("status").alias("status"),
                F.col("counters").alias("counters"),
            )
        ).alias("s")
    )
    state = latest.select("account_id", "s.trade_name", "s.status", "s.counters", "s.ingested_at")
    run(state, change_writer(root, ["account_id"]), checkpoint, "update", stop_after_batches)


def daily_opening_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    sources: Sequence[str],
    zone: str = "UTC",
    files_per_batch: int | None = None,
    stop_after_batches: int | None = None,
) -> None:
    """Each client's opening counters per day; a late earlier snapshot replaces the opening."""
    rows = by_client(file_stream(spark, source, SNAPSHOT_SCHEMA, files_per_batch), None, zone)
    write = change_writer(root, ["client", "date"], sources=",".join(sources))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(opening_snapshots(batch), batch_id)

    run(rows, handle, checkpoint, "append", stop_after_batches)


def published(spark: SparkSession, root: str) -> DataFrame:
    """The result of a stream's micro-batches so far: one row per key."""
    listed = parts.listed(spark, root)
    if listed and "sources" in listed[0]:
        sources = listed[0]["sources"].split(",")
        return opening_counters(parts.read(spark, root), sources).select(*report_columns(sources))
    return newest(spark, root).drop("change")
