"""Client identity jobs: names shared by accounts, spelling variants, probable same business.

The daily report keys clients by trade name verbatim, so two accounts with one name are
merged and one business spelled two ways is split. These jobs measure both effects.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countersnap.operators.components import connected_components
from countersnap.plans import inputs


def folded_names(names: Column) -> Column:
    """Names in composed form (NFC), lower case, trimmed, inner white space as single blanks.

    A pandas UDF, applied to distinct names only. Its body is a nested function, so it travels to the executors by value and needs
    no copy of this package there.
    """

    def fold(batch: pd.Series) -> pd.Series:
        import unicodedata as ud

        return batch.map(lambda n: None if n is None else " ".join(ud.normalize("NFC", n).lower().split()))

    return F.pandas_udf(fold, "string")(names)


def trade_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Trade names used by two or more account ids, with the most ids sharing one instant."""
    rows = inputs.snapshots(spark, folder).where(
        F.col("clientAccount.tradeName").isNotNull() & F.col("clientAccount.id").isNotNull()
    ).select(
        F.col("clientAccount.tradeName").alias("trade_name"),
        F.col("clientAccount.id").alias("account_id"),
        "ingestion_ts",
    )
    per_name = rows.groupBy("trade_name").agg(
        F.countDistinct("account_id").alias("accounts"), F.count(F.lit(1)).alias("snapshots")
    )
    per_instant = (
        rows.where(F.col("ingestion_ts").isNotNull())
        .groupBy("trade_name", "ingestion_ts")
        .agg(F.countDistinct("account_id").alias("n"))
        .groupBy("trade_name")
        .agg(F.max("n").alias("max_same_instant"))
    )
    return (
        per_name.where(F.col("accounts") >= 2)
        .join(per_instant, "trade_name", "left")
        .select("trade_name", "accounts", "snapshots", F.coalesce("max_same_instant", F.lit(0)).alias("max_same_instant"))
    )


def trade_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trade names whose folded form is shared with another distinct name."""
    names = (
        inputs.snapshots(spark, folder)
        .where(F.col("clientAccount.tradeName").isNotNull())
        .groupBy(F.col("clientAccount.tradeName").alias("trade_name"))
        .agg(F.count(F.lit(1)).alias("snapshots"))
        .withColumn("folded", folded_names(F.col("trade_name")))
    )
    groups = names.groupBy("folded").agg(F.count(F.lit(1)).cast("int").alias("variants")).where(
        F.col("variants") >= 2
    )
    return names.join(groups, "folded").select("trade_name", "folded", "variants", "snapshots")


def client_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts grouped when linked by a shared tax number or exact (non-empty) trade name."""
    snaps = inputs.snapshots(spark, folder).where(F.col("clientAccount.id").isNotNull())
    account = F.col("clientAccount.id")
    nodes = snaps.select(account.alias("node")).distinct()
    vat = snaps.where(F.col("clientAccount.vatNumber").isNotNull()).select(
        account.alias("node"), F.concat(F.lit("vat:"), F.col("clientAccount.vatNumber")).alias("key")
    )
    name = snaps.where(
        F.col("clientAccount.tradeName").isNotNull() & (F.col("clientAccount.tradeName") != F.lit(""))
    ).select(account.alias("node"), F.concat(F.lit("name:"), F.col("clientAccount.tradeName")).alias("key"))
    components = connected_components(nodes, vat.unionByName(name))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("account_id"), "component", "size"
    )


def account_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that used more than one trade name, with when each name was seen.

    The name-keyed report splits such an account into one client per name; this lists, per
    account and name, its first and last instant and number of rows (duplicates included).
    """
    rows = inputs.snapshots(spark, folder).where(
        F.col("clientAccount.id").isNotNull() & F.col("clientAccount.tradeName").isNotNull()
    )
    per_name = rows.groupBy(
        F.col("clientAccount.id").alias("account_id"), F.col("clientAccount.tradeName").alias("trade_name")
    ).agg(
        F.min("ingestion_ts").alias("first_seen"),
        F.max("ingestion_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    names = per_name.withColumn("names", F.count(F.lit(1)).over(Window.partitionBy("account_id")).cast("int"))
    return names.where(F.col("names") >= 2)


__all__ = ["account_renames", "client_identity_components", "trade_name_collisions", "trade_name_variants"]
