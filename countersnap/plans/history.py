"""History jobs keyed by client account: coverage, churn, changes, streaks and state.

All of them start from valid rows (an account id and an instant) and take calendar days
in UTC. Per-day selections go through :mod:`countersnap.operators.daily`, so each job's
first shuffle carries pivoted counters and is pre-aggregated map-side; later windows run
per account over at most one row per day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countersnap.functions.time import UTC, utc_date
from countersnap.operators.counters import pivot_array, pivot_grouped
from countersnap.operators.daily import (
    account_days,
    account_openings,
    month_start,
    to_long,
    week_start,
)
from countersnap.operators.selection import pick_first, pick_first_tied
from countersnap.operators.snapshots import account_id, by_account, has_account_and_instant, instant, trade_name
from countersnap.plans import inputs
from countersnap.plans.report import AS_OF

END_DATE = date(2024, 4, 7)
INBOX = "invoicing_inbox_new"
SYNC_ERROR = "banking_account_sync_error"


def client_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: first and last day, days seen, days missed in between, longest gap."""
    rows = by_account(inputs.snapshots(spark, folder), None, UTC, extra=[trade_name().alias("name")])
    per_day = rows.groupBy("account_id", "date").agg(F.count(F.lit(1)).alias("n"))
    by_date = Window.partitionBy("account_id").orderBy("date")
    gaps = per_day.withColumn(
        "gap", F.datediff(F.lead("date").over(by_date), F.col("date")) - 1
    )
    spans = gaps.groupBy("account_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("days_seen"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"),
        F.sum("n").alias("snapshots"),
    )
    names = rows.groupBy("account_id").agg(F.countDistinct("name").cast("int").alias("names"))
    return spans.join(names, "account_id").select(
        "account_id",
        "first_date",
        "last_date",
        "days_seen",
        (F.datediff("last_date", "first_date") + 1 - F.col("days_seen")).cast("int").alias("days_missed"),
        "longest_gap",
        "snapshots",
        "names",
    )


def daily_source_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and reported source: accounts seen, accounts reporting, sum and max of openings."""
    sources = inputs.sources(spark, folder)
    openings = account_openings(inputs.snapshots(spark, folder), sources)
    long = to_long(openings, ["account_id", "date"], sources)
    return long.groupBy("date", "source").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count("value").alias("reporting"),
        F.sum("value").alias("total"),
        F.max("value").alias("max_value"),
    )


def day_over_day_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each account's opening counters from its previous observed day."""
    sources = inputs.sources(spark, folder)
    openings = account_openings(inputs.snapshots(spark, folder), sources)
    w = Window.partitionBy("account_id").orderBy("date")
    # The previous day is looked up on the wide rows, before they become one row per source.
    with_prev = openings.select(
        "account_id", "date", F.lag("date").over(w).alias("prev_date"),
        F.lag(F.struct(*sources)).over(w).alias("prev"), *sources,
    ).where(F.col("prev_date").isNotNull())
    changes = [F.struct(F.lit(s).alias("source"), F.col("prev")[s].alias("prev_value"), F.col(s).alias("value")) for s in sources]
    return with_prev.select("account_id", "date", "prev_date", F.inline(F.array(*changes))).select(
        "account_id", "date", "source", "prev_date", "prev_value", "value",
        (F.col("value") - F.col("prev_value")).alias("delta"),
    )


def top_backlog_clients(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The accounts with the largest opening inbox backlog each day (ties at the edge kept)."""
    days = account_openings(inputs.snapshots(spark, folder), [INBOX], with_name=True)
    inbox = days.select("date", "account_id", "trade_name", F.col(INBOX).alias("inbox")).where(
        F.col("inbox").isNotNull()
    )
    ranked = inbox.withColumn(
        "rank", F.rank().over(Window.partitionBy("date").orderBy(F.col("inbox").desc()))
    )
    return ranked.where(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("int"))


def sync_error_streaks(spark: SparkSession, folder: str, min_days: int = 3) -> DataFrame:
    """Runs of consecutive days on which an account's opening bank sync error count is above 0."""
    openings = account_openings(inputs.snapshots(spark, folder), [SYNC_ERROR])
    errors = openings.where(F.col(SYNC_ERROR) > 0)
    w = Window.partitionBy("account_id").orderBy("date")
    islands = errors.withColumn("island", F.date_sub(F.col("date"), F.row_number().over(w)))
    streaks = islands.groupBy("account_id", "island").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max(SYNC_ERROR).alias("peak"),
    )
    return streaks.where(F.col("days") >= min_days).drop("island")


def client_churn_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Per ISO week: active accounts, accounts gained and lost against the week before."""
    rows = by_account(inputs.snapshots(spark, folder), None, UTC)
    active = rows.select("account_id", week_start(F.col("date")).alias("week_start")).distinct()
    w = Window.partitionBy("account_id").orderBy("week_start")
    flagged = active.select(
        "week_start",
        F.coalesce(F.lag("week_start").over(w) != F.date_sub("week_start", 7), F.lit(True)).alias("gained"),
        F.coalesce(F.lead("week_start").over(w) != F.date_add("week_start", 7), F.lit(True)).alias("leaves"),
    )
    per_week = flagged.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("gained"), 1)).alias("gained"),
    )
    lost = (
        flagged.where("leaves")
        .groupBy(F.date_add("week_start", 7).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("lost"))
    )
    span = active.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    weeks = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return (
        weeks.join(per_week, "week_start", "left")
        .join(lost, "week_start", "left")
        .select(
            "week_start",
            F.coalesce("active", F.lit(0)).alias("active"),
            F.coalesce("gained", F.lit(0)).alias("gained"),
            F.coalesce("lost", F.lit(0)).alias("lost"),
        )
    )


def new_clients_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts seen for the first time each day, with how many carry a placeholder or no name."""
    rows = inputs.snapshots(spark, folder).where(has_account_and_instant()).select(
        account_id().alias("account_id"), instant().alias("ingested_at"), trade_name().alias("name")
    )
    first = pick_first(rows, ["account_id"], [F.col("ingested_at").asc(), F.col("name").asc_nulls_first()])
    folded = F.lower(F.regexp_replace(F.col("name"), r"^\s+|\s+$", ""))
    return first.groupBy(utc_date(F.col("ingested_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("new_accounts"),
        F.count(F.when(folded == F.lit("mi empresa"), 1)).alias("placeholder_names"),
        F.count(F.when(F.col("name").isNull() | (F.col("name") == F.lit("")), 1)).alias("unnamed"),
    )


def weekly_counter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, ISO week and source: min, max and mean of the daily opening value."""
    sources = inputs.sources(spark, folder)
    openings = account_openings(inputs.snapshots(spark, folder), sources)
    long = to_long(
        openings.withColumn("week_start", week_start(F.col("date"))), ["account_id", "week_start"], sources
    )
    return long.groupBy("account_id", "week_start", "source").agg(
        F.count("value").cast("int").alias("days"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def stale_clients(
    spark: SparkSession, folder: str, as_of: date = AS_OF, max_age_days: int = 3
) -> DataFrame:
    """Accounts whose latest snapshot on or before ``as_of`` is older than ``max_age_days``."""
    rows = by_account(
        inputs.snapshots(spark, folder),
        None,
        UTC,
        extra=[F.col("status"), trade_name().alias("last_name")],
    ).where(F.col("date") <= F.lit(as_of))
    last = pick_first(
        rows,
        ["account_id"],
        [F.col("ingested_at").desc(), F.col("status").asc_nulls_first(), F.col("last_name").asc_nulls_first()],
    )
    return last.where(F.col("date") < F.lit(as_of - timedelta(days=max_age_days))).select(
        "account_id",
        F.col("date").alias("last_date"),
        F.datediff(F.lit(as_of), F.col("date")).cast("int").alias("days_silent"),
        F.col("status").alias("last_status"),
        "last_name",
    )


def latest_state_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's most recent snapshot overall, by instant, pivoted: the current backlog."""
    sources = inputs.sources(spark, folder)
    rows = by_account(
        inputs.snapshots(spark, folder), None, UTC, extra=[trade_name().alias("trade_name"), F.col("status")]
    )
    # Only rows that share the latest instant are pivoted, to settle ties by their counters.
    latest = pick_first_tied(rows, ["account_id"], "ingested_at", ascending=False)
    wide = pivot_array(latest, sources, ["account_id", "trade_name", "status", "ingested_at"])
    return pick_first(
        wide, ["account_id"], [F.col(c).asc_nulls_first() for c in ("trade_name", "status", *sources)]
    )


def month_end_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's closing counters for every month: the month's latest instant, pooled."""
    sources = inputs.sources(spark, folder)
    rows = by_account(inputs.snapshots(spark, folder), None, UTC).withColumn("month", month_start(F.col("date")))
    latest = pick_first_tied(rows, ["account_id", "month"], "ingested_at", ascending=False)
    return pivot_grouped(latest, ["account_id", "month", "ingested_at"], sources)


def counter_change_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's opening values per source as intervals of unchanged value."""
    sources = inputs.sources(spark, folder)
    openings = account_openings(inputs.snapshots(spark, folder), sources)
    by_day = Window.partitionBy("account_id").orderBy("date")
    account = Window.partitionBy("account_id")
    days = openings.select(
        "account_id", "date", *sources, F.lag(F.struct(*sources)).over(by_day).alias("prev"),
        F.row_number().over(by_day).alias("nth"), F.lag("date").over(by_day).alias("prev_date"),
        F.count("*").over(account).alias("all_days"), F.max("date").over(account).alias("last_date"),
    )
    # Only the days on which a source's value changes become rows of their own.
    changed = [
        F.when((F.col("nth") == 1) | ~F.col("prev")[s].eqNullSafe(F.col(s)),
               F.struct(F.lit(s).alias("source"), F.col(s).alias("value")))
        for s in sources
    ]
    starts = days.select(
        "account_id", "date", "nth", "prev_date", "all_days", "last_date", F.inline(F.array_compact(F.array(*changed)))
    )
    w = Window.partitionBy("account_id", "source").orderBy("date")
    return starts.select(
        "account_id", "source", F.col("date").alias("valid_from"),
        F.coalesce(F.lead("prev_date").over(w), "last_date").alias("valid_to"),
        (F.coalesce(F.lead("nth").over(w), F.col("all_days") + 1) - F.col("nth")).cast("int").alias("days"),
        "value",
    )


def general_forward_fill(spark: SparkSession, folder: str, end_date: date = END_DATE) -> DataFrame:
    """A row for every account and day from its first day to ``end_date``.

    Observed days use the day's opening counters; every other day repeats the closing
    counters of the most recent observed day (``source_date``). Gap rows are generated per
    observed day with ``sequence``, so each row is produced where its source day lives.
    """
    sources = inputs.sources(spark, folder)
    days = account_days(inputs.snapshots(spark, folder), sources, opening=True, closing=True).where(
        F.col("date") <= F.lit(end_date)
    )
    w = Window.partitionBy("account_id").orderBy("date")
    nxt = F.coalesce(F.date_sub(F.lead("date").over(w), 1), F.lit(end_date))
    with_next = days.withColumn("fill_to", nxt)
    observed = with_next.select(
        "account_id",
        "date",
        F.col("date").alias("source_date"),
        F.col("open_ts").alias("ingested_at"),
        *[F.col(f"open_{s}").alias(s) for s in sources],
    )
    gaps = with_next.where(F.col("fill_to") > F.col("date")).select(
        "account_id",
        F.explode(F.sequence(F.date_add("date", 1), F.col("fill_to"))).alias("date"),
        F.col("date").alias("source_date"),
        F.col("close_ts").alias("ingested_at"),
        *[F.col(f"close_{s}").alias(s) for s in sources],
    )
    return observed.unionByName(gaps)


__all__ = [
    "client_churn_weekly",
    "client_coverage",
    "counter_change_intervals",
    "daily_source_totals",
    "day_over_day_changes",
    "general_forward_fill",
    "latest_state_per_client",
    "month_end_counters",
    "new_clients_per_day",
    "stale_clients",
    "sync_error_streaks",
    "top_backlog_clients",
    "weekly_counter_summary",
]
