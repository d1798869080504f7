"""Which accounts and rows may go: long-revoked accounts, and old snapshots no report needs."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countersnap.functions.time import utc_date
from countersnap.operators.ingest import classify
from countersnap.operators.selection import broadcast_if_small
from countersnap.operators.snapshots import account_id, instant, trade_name


def revoked_accounts(snapshots: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Accounts (``account_id``) last seen ``days`` or more before ``as_of`` whose latest status is
    revoked. Of several latest rows, all must say so."""
    revoked = F.lower("status") == "revoked"
    latest = F.max(F.when(F.col("status").isNotNull() & instant().isNotNull(), F.struct(instant(), (~revoked).alias("other"))))
    accounts = snapshots.where(account_id().isNotNull()).groupBy(account_id().alias("account_id")).agg(
        F.max(instant()).alias("last_seen"), latest.alias("latest")
    )
    return accounts.where((F.col("last_seen") <= F.lit(as_of - timedelta(days=days))) & ~F.col("latest.other")).select("account_id")


def marked(rows: DataFrame, key: Column, keys: DataFrame, mark: str) -> DataFrame:
    """``rows`` with the column ``mark``: whether ``key`` is one of ``keys`` (distinct, one column).

    The keys are sent to every task only if they are few.
    """
    found = keys.select(F.col(keys.columns[0]).alias(f"{mark}_key"), F.lit(True).alias(mark))
    joined = rows.join(broadcast_if_small(found), key == F.col(f"{mark}_key"), "left")
    return joined.select(*[rows[c] for c in rows.columns], F.coalesce(mark, F.lit(False)).alias(mark))


def purge_marks(snapshots: DataFrame, accounts: DataFrame) -> DataFrame:
    """``snapshots`` with ``leaves``: true for the rows of ``accounts``, and for rows without an
    account whose partnership is one of theirs."""
    own = marked(snapshots, account_id(), accounts, "own")
    partnerships = own.where("own").select("id").where("id is not null").distinct()
    both = marked(own, F.when(account_id().isNull(), F.col("id")), partnerships, "theirs")
    return both.withColumn("leaves", F.col("own") | F.col("theirs")).drop("own", "theirs")


def archive_marks(snapshots: DataFrame, as_of: date, keep_days: int) -> DataFrame:
    """``snapshots`` with ``leaves``: true for rows dated more than ``keep_days`` before ``as_of``,
    unless they are an account's earliest of the day under their trade name.

    Those are all that later reports read of old days.
    """
    day = utc_date(instant())
    old = day < F.lit(as_of - timedelta(days=keep_days))
    key = F.struct(account_id(), trade_name(), day)
    first = (
        snapshots.where(old & trade_name().isNotNull())
        .groupBy(key.alias("day_key"))
        .agg(F.min(instant()).alias("first_instant"))
    )
    # Only old rows with a name can match. The others keep their own keys, which spread them over all tasks.
    joined = snapshots.join(broadcast_if_small(first), key == F.col("day_key"), "left")
    leaves = F.coalesce(old, F.lit(False)) & (F.col("first_instant").isNull() | (instant() > F.col("first_instant")))
    return joined.select(*[snapshots[c] for c in snapshots.columns], leaves.alias("leaves"))


def _without(body: str | None, places: list[int] | None) -> str | None:
    if body is None or not places:
        return body
    value = json.loads(body)
    gone = set(places)
    value["partnerships"] = [p for i, p in enumerate(value["partnerships"]) if i not in gone]
    return json.dumps(value, ensure_ascii=False)


def erase_accounts(responses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Saved responses without the partnerships of ``accounts``; ``removed`` counts those taken out.

    Bodies that hold none keep their exact text. A body that lists no partnerships, such as one cut
    off half-way, is emptied if it names one of the accounts in double quotes.
    """
    read = classify(responses)
    # Between two double quotes lies whatever a body of another form could name.
    quoted = F.split("body", '"')
    quoted = F.when(F.size(quoted) > 2, F.slice(quoted, 2, F.size(quoted) - 2))
    ids = F.when(F.col("items").isNotNull(), F.transform("items", lambda e: F.try_variant_get(e, "$.clientAccount.id", "string")))
    named = read.select(
        "response_id", F.col("items").isNotNull().alias("listed"), F.posexplode(F.coalesce(ids, quoted)).alias("place", "name")
    ).where("listed or name <> ''")
    hits = marked(named, F.col("name"), accounts, "gone").where("gone").groupBy("response_id", "listed").agg(
        F.collect_set("place").alias("places")
    )
    joined = responses.join(hits, "response_id", "left")
    listed = F.coalesce("listed", F.lit(False))
    # Arrow would hand Python ten thousand bodies at once, and one body holds a whole response.
    cut = F.udf(_without, "string", useArrow=False)(F.when(listed, F.col("body")), "places")
    body = F.when(F.col("places").isNull(), F.col("body")).when(listed, cut)
    return joined.select(
        *[body.alias(c) if c == "body" else F.col(c) for c in responses.columns],
        F.when(listed, F.size("places")).otherwise(0).cast("long").alias("removed"),
    )
