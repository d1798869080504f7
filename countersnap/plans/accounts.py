"""Jobs that follow client accounts over time: their attributes, their pending work, and who does it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countersnap.functions.time import utc_date
from countersnap.operators.counters import pivot_grouped
from countersnap.operators.selection import pick_first_tied
from countersnap.operators.snapshots import account_id, by_account, has_account_and_instant
from countersnap.operators.worklist import episodes, waiting_items
from countersnap.plans import inputs
from countersnap.session import shared_root

ATTRIBUTES = {
    "trade_name": "clientAccount.tradeName",
    "vat_number": "clientAccount.vatNumber",
    "country_code": "clientAccount.countryCode",
    "status": "status",
}
ACCOUNTANTS = 12


def client_account_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's name, tax number, country and status over time, as periods without gaps.

    An attribute keeps its last known value; accounts' rows of one instant are pooled first.
    """
    rows = inputs.snapshots(spark, folder).where(has_account_and_instant())
    values = {name: F.lower(path) if name == "status" else F.col(path) for name, path in ATTRIBUTES.items()}
    pooled = rows.groupBy(account_id().alias("account_id"), F.col("ingestion_ts").alias("valid_from")).agg(
        *[F.max(value).alias(name) for name, value in values.items()]
    )
    in_order = Window.partitionBy("account_id").orderBy("valid_from")
    known = pooled.select("account_id", "valid_from", *[F.last(a, ignorenulls=True).over(in_order).alias(a) for a in ATTRIBUTES])
    state = F.struct(*ATTRIBUTES)
    changes = known.withColumn("same", state.eqNullSafe(F.lag(state).over(in_order))).where("not same")
    return changes.select("account_id", *ATTRIBUTES, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def work_clearance_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and month in which work began to wait: how often it did, and how long until it
    was cleared.

    Equal durations are counted before the median is taken. Fetches are shared by all accounts,
    so there are few different durations, however many accounts there are.
    """
    found = episodes(inputs.snapshots(spark, folder), inputs.sources(spark, folder))
    hours = (F.unix_micros("cleared") - F.unix_micros("started")) / F.lit(3.6e9)
    month = F.trunc(utc_date(F.col("started")), "month")
    counted = found.groupBy("source", month.alias("month"), hours.alias("hours")).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("source", "month").agg(
        F.sum("n").alias("episodes"),
        F.coalesce(F.sum(F.when(F.col("hours").isNotNull(), F.col("n"))), F.lit(0)).alias("cleared"),
        F.percentile("hours", F.lit(0.5), F.col("n")).alias("median_hours"),
        F.max("hours").alias("max_hours"),
    )


def pending_work_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Since when each account's pending work waits: items per source and day of arrival."""
    items = waiting_items(inputs.snapshots(spark, folder), inputs.sources(spark, folder))
    return items.groupBy("account_id", "source", utc_date(F.col("arrived_at")).alias("arrived_on")).agg(
        F.sum("items").alias("items")
    )


def in_turns(rows: DataFrame, order: list, hands: int) -> DataFrame:
    """``rows`` in ``order`` dealt in turns to hands 1 to ``hands`` (column ``hand``).

    Rows are sorted in ranges, each numbered on its own, and a range starts where the one before it
    ended, so no task sees all rows. ``order`` must leave no ties.
    """
    shared_root(rows.sparkSession)
    ranged = rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    # One row per range: as many as there are partitions.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    placed = ranged.withColumn("place", place).join(F.broadcast(starts), "range")
    return placed.select(*rows.columns, ((F.col("start") + F.col("place") - 1) % hands + 1).cast("int").alias("hand"))


def balanced_client_portfolios(spark: SparkSession, folder: str, accountants: int = ACCOUNTANTS) -> DataFrame:
    """Every account given to one of the accountants, who get about equal work and accounts.

    Accounts are dealt in turns from most to least work. An accountant's account is then never
    smaller than the next one dealt to any other, so totals differ by one account's work at most.
    """
    sources = inputs.sources(spark, folder)
    latest = pick_first_tied(by_account(inputs.snapshots(spark, folder)), ["account_id"], "ingested_at", ascending=False)
    pending = [F.greatest(F.coalesce(F.col(s), F.lit(0)), F.lit(0)) for s in sources]
    works = pivot_grouped(latest, ["account_id"], sources).select("account_id", sum(pending, F.lit(0)).cast("long").alias("work"))
    dealt = in_turns(works, [F.col("work").desc(), F.col("account_id")], accountants)
    return dealt.select("account_id", F.col("hand").alias("accountant"), "work")
