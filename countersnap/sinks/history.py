"""The compacted history of landed responses, with a column for every member the feed ever sent.

The landing table has typed columns for the members that reports need and keeps the others as JSON
text. Compaction looks at all landed rows for the names and types of those others and gives each a
column of its own, so a new field needs no change of any schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countersnap.functions.shapes import storable
from countersnap.sinks import landing
from countersnap.sinks.publish import current_version, publish, read_published, stage


def with_member_columns(landed: DataFrame) -> DataFrame:
    """``landed`` with the members in ``other_members`` as columns, typed by their values.

    Members whose values have several types become text. A name that differs from another column's
    only in case gets an underscore at its end, since columns are found without regard to case.
    """
    others = landed.withColumn("other_members", F.try_parse_json("other_members"))
    shape = others.where("other_members is not null").agg(F.schema_of_variant_agg("other_members")).first()[0]
    if not shape or not shape.startswith("OBJECT<"):
        return landed.drop("other_members")
    members = storable(T.DataType.fromDDL(shape.replace("OBJECT<", "STRUCT<")))
    if not isinstance(members, T.StructType):
        return landed.drop("other_members")
    taken = {c.lower() for c in landed.columns}
    columns = []
    for field in members:
        name = field.name
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        value = F.try_element_at(F.try_variant_get("other_members", "$", "map<string,variant>"), F.lit(field.name))
        columns.append(value.try_cast(field.dataType).alias(name))
    return others.select("*", *columns).drop("other_members")


def compact_landing(spark: SparkSession, landing_root: str, table_root: str) -> str:
    """Publish all landed rows as one table; returns its version.

    The table is switched to only once it is fully written and checked. When nothing was landed since the
    published version, that version stays.
    """
    landed = landing.read_landing(spark, landing_root)
    rows = landed.count()
    published = current_version(spark, table_root)
    if published and read_published(spark, table_root).count() == rows:
        return published
    version, written = stage(with_member_columns(landed), table_root)
    publish(spark, table_root, version, rows, written)
    return version
