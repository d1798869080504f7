"""Jobs over saved partner API responses: rejects, schema drift, and the ingest itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersnap.functions.envelopes import json_kind
from countersnap.functions.time import MADRID, day_key, utc_date
from countersnap.operators.ingest import classify, stamped_rows
from countersnap.plans import inputs
from countersnap.schema import PARTNER_STATUS_COLUMNS
from countersnap.session import run_folder, shared_root
from countersnap.sinks import files, landing


def envelope_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Responses the ingest must reject, with the first reason that applies."""
    classified = classify(inputs.envelopes(spark, folder))
    return classified.where(F.col("reason").isNotNull()).select(
        "response_id",
        "account_ref",
        "fetched_at",
        "http_status",
        "reason",
        F.length("body").cast("int").alias("body_chars"),
    )


def _partnership_elements(spark: SparkSession, folder: str) -> DataFrame:
    classified = classify(inputs.envelopes(spark, folder))
    return classified.where("http_status = 200").select(
        "response_id", "account_ref", "fetched_at", F.explode("items").alias("e")
    )


def envelope_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Which member names partnership objects carry, per UTC month of the fetch."""
    elements = _partnership_elements(spark, folder).withColumn(
        "month", F.trunc(utc_date(F.col("fetched_at")), "month")
    )
    top = elements.select(
        "response_id",
        "month",
        F.explode(F.try_variant_get("e", "$", "map<string,variant>")).alias("field", "value"),
    )
    nested = elements.select(
        "response_id",
        "month",
        F.explode(F.try_variant_get("e", "$.clientAccount", "map<string,variant>")).alias("key", "value"),
    ).select("response_id", "month", F.concat(F.lit("clientAccount."), "key").alias("field"), "value")
    fields = top.unionByName(nested)
    return fields.groupBy("field", "month").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count(F.when(F.is_variant_null("value"), 1)).alias("null_values"),
        F.countDistinct("response_id").alias("responses"),
    )


def envelope_counter_type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Responses whose counter values arrive as fractional numbers or non-numbers."""
    elements = _partnership_elements(spark, folder)
    counters = elements.select(
        "response_id",
        "account_ref",
        "fetched_at",
        F.explode(F.try_variant_get("e", "$.counters", "array<variant>")).alias("c"),
    )
    kinds = counters.select(
        "response_id", "account_ref", "fetched_at", json_kind(F.variant_get("c", "$.count", "variant")).alias("kind")
    ).where(F.col("kind").isNotNull())
    per_response = kinds.groupBy("response_id", "account_ref", "fetched_at").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(name) for k, name in (
            ("integer", "integers"), ("decimal", "decimals"), ("other", "others"), ("null", "nulls"))]
    )
    return per_response.where((F.col("decimals") > 0) | (F.col("others") > 0))


def pending_batches(
    spark: SparkSession, envelopes: DataFrame, root: str, max_batches: int | None = None
) -> DataFrame:
    """Keys (``response_id, fetched_at, ingest_day``) of responses not processed yet.

    Responses in the ledger (landed, or rejected earlier) are dropped by id, reading no
    body. Responses whose files a stopped run committed without recording them are found
    in the landing table (reading only their days' partitions), entered in the ledger and
    left out. ``max_batches`` keeps the oldest fetches only. The keys are checkpointed, so
    the writes that follow cannot change which responses this run processes.
    """
    shared_root(spark)
    recorded = landing.read_ledger(spark, root).select("response_id")
    keys = envelopes.select(
        "response_id", "fetched_at", day_key(F.col("fetched_at"), MADRID).alias("ingest_day")
    )
    candidates = keys.join(recorded, "response_id", "left_anti")
    if files.has_data(spark, root):
        committed = landing.landed_counts(spark, root, candidates).checkpoint(eager=True)
        if not committed.isEmpty():
            landing.record(spark, root, committed, landing.new_run_id())
            candidates = candidates.join(committed.select("response_id"), "response_id", "left_anti")
    if max_batches is not None:
        candidates = candidates.orderBy("fetched_at", "response_id").limit(max_batches)
    return candidates.checkpoint(eager=True)


def land_batches(spark: SparkSession, envelopes: DataFrame, pending: DataFrame, root: str) -> DataFrame:
    """Parse, stamp and append the pending responses; returns ``response_id, records`` landed.

    Bodies are read for the pending responses only and parsed once, inside the write. The
    counts are read back from the landing table, so they report what is actually there.
    """
    chosen = envelopes.join(pending.select("response_id"), "response_id", "left_semi")
    landing.append_rows(stamped_rows(classify(chosen)), root)
    return landing.landed_counts(spark, root, pending)


def ingest(
    spark: SparkSession,
    envelopes: DataFrame,
    root: str,
    max_batches: int | None = None,
) -> DataFrame:
    """Land every accepted response not landed yet; returns ``response_id, records`` landed now.

    ``max_batches`` bounds one run (oldest fetches first), for catching up a backlog in
    steps. Rejected responses are entered in the ledger with 0 records, so later runs skip
    them without parsing them again. A run stopped at any point is completed by running it
    again.
    """
    pending = pending_batches(spark, envelopes, root, max_batches)
    counts = land_batches(spark, envelopes, pending, root).checkpoint(eager=True)
    processed = pending.select("response_id").join(counts, "response_id", "left").select(
        "response_id", F.coalesce("records", F.lit(0)).alias("records")
    )
    landing.record(spark, root, processed, landing.new_run_id())
    return counts


def ingest_partner_status(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the saved responses into a landing table and return its rows."""
    root = root or run_folder(spark, "landing")
    ingest(spark, inputs.envelopes(spark, folder), root)
    return landing.read_landing(spark, root).select(*PARTNER_STATUS_COLUMNS)


def batch_record_report(spark: SparkSession, root: str) -> DataFrame:
    """The records landed per batch, as entered in the ledger."""
    return landing.read_ledger(spark, root).select("response_id", "records", "run_id", "recorded_at")


def ingest_resume_after_stop(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Recovery drill: an ingest stopped part way is run again, and every batch lands once.

    1. A bounded run processes the oldest third of the responses, then stops.
    2. A run commits the files of the next third and stops before entering them in the
       ledger (the worst moment to stop).
    3. A normal run completes the backlog; it finds the committed-but-unrecorded batches in
       the table and does not land them again.

    Returns the landing table after the final run.
    """
    root = root or run_folder(spark, "landing")
    envelopes = inputs.envelopes(spark, folder)
    step = max(1, envelopes.count() // 3)
    ingest(spark, envelopes, root, max_batches=step)
    land_batches(spark, envelopes, pending_batches(spark, envelopes, root, step), root)
    ingest(spark, envelopes, root)
    return landing.read_landing(spark, root).select(*PARTNER_STATUS_COLUMNS)
