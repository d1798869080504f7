"""Mix sources to target weights along a low-discrepancy schedule.

Each source gets a share of the mixture in proportion to its weight, but at most
``max_passes`` times its own words; what a capped source leaves goes to the others by weight.
The words of a source are laid end to end in a shuffled order and cut into blocks of equal
length. Multiples of the golden ratio, taken modulo 1 and mapped through the cumulative
shares, deal the slots of the mixture to the sources, so that every stretch of it holds the
sources in nearly their target shares. The n-th slot of a source takes its n-th block.

Null ids, sources and texts are allowed: null is a source of its own, and a text without
words is never taken. An empty table gives an empty mixture. Repeated rows count one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countersnap.llm.common import WORD, free_name, running_totals, table, written

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 1024
MAX_PASSES = 3
ROWS_PER_BLOCK = 1000
CELLS = 1024
# Columns of the mixture besides those of the documents.
ADDED = ("mix_source", "mix_row", "mix_size", "source_size", "target", "slot", "first_word", "words")


def cyclic_weights(docs: DataFrame, source: str = "source", cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating, for the sources in code point order, null last."""
    order = Window.orderBy(F.col(source).asc_nulls_last())
    sources = docs.select(source).distinct()
    return sources.select(
        source, ((F.row_number().over(order) - 1) % cycle + 1).cast("double").alias("weight")
    )


def source_targets(sizes: DataFrame, weights: DataFrame, max_passes: int) -> DataFrame:
    """Per source: its words, target words, and the interval of its share in [0, 1).

    With sources ordered by the ratio of cap to weight, the common level that the sources
    below their caps reach is the largest of the levels left after capping each prefix.
    """
    every = Window.partitionBy()
    before = Window.orderBy(
        F.col("cap") / F.col("weight"), F.col("mix_source")
    ).rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.orderBy("mix_source").rowsBetween(Window.unboundedPreceding, 0)
    totals = sizes.groupBy("mix_source").agg(F.sum("mix_size").alias("source_size"))
    weights = weights.select(F.col("source").alias("w_source"), "weight")
    totals = totals.join(weights, F.col("mix_source").eqNullSafe(F.col("w_source"))).drop("w_source")
    levels = totals.withColumn("cap", F.lit(float(max_passes)) * F.col("source_size")).withColumn(
        "level",
        (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    )
    targets = levels.withColumn(
        "target", F.least("cap", F.col("weight") * F.max("level").over(every))
    )
    all_words = F.greatest(F.sum("target").over(every), F.lit(1.0))
    return targets.select(
        "mix_source",
        "source_size",
        "target",
        ((F.sum("target").over(so_far) - F.col("target")) / all_words).alias("low"),
        (F.sum("target").over(so_far) / all_words).alias("high"),
    )


def slot_schedule(spark: SparkSession, targets: DataFrame, slots: int) -> DataFrame:
    """Slots of the mixture with their source and their rank among the source's slots."""
    point = F.pmod(F.col("id") * F.lit(GOLDEN), F.lit(1.0))
    points = spark.range(slots).select(
        F.col("id").alias("slot"), point.alias("point"), F.floor(point * CELLS).alias("cell")
    )
    cells = targets.where("high > low").select(
        F.col("mix_source").alias("slot_source"),
        "low",
        "high",
        F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias(
            "cell"
        ),
    )
    dealt = points.join(cells, "cell").where("point >= low and point < high")
    dealt = dealt.select(
        "slot", "slot_source", F.floor(F.col("slot") / 100_000).alias("part"), F.lit(1).alias("one")
    )
    return running_totals(dealt, "slot_source", "part", [F.col("slot")], {"rank": "one"}).select(
        "slot", "slot_source", "rank"
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    max_passes: int = MAX_PASSES,
    block_words: int = BLOCK_WORDS,
    source: str = "source",
    text: str = "text",
    doc_id: str = "doc_id",
    cut: bool = True,
) -> DataFrame:
    """The mixture: one row for each piece of a document inside one block. Without ``cut``, a
    document is one piece each time it is taken, in the slot of its first block.

    ``weights`` has one row (source, weight) per source. All columns of ``docs`` are kept,
    but for columns of the same names as the added ones, which are replaced: ``mix_row``
    (with ``mix_source``, a row's identity), ``mix_size``, ``source_size``, ``target``,
    ``slot`` (position in the mixture), ``first_word`` and ``words`` (the piece, from 0). A
    document that is not taken has one row with null ``slot`` and 0 words. Blocks that the
    schedule has no slot for follow at its end.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in ADDED]
    of_source = F.col(source).alias("mix_source")
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("mix_size")
    totals = written(
        docs.select(of_source, size).groupBy("mix_source").agg(F.sum("mix_size").alias("mix_size"), F.count("*").alias("rows")),
        "source-sizes",
    )
    total = totals.agg(F.sum("mix_size"), F.max("rows")).first()
    words, most_rows = total[0] or 0, total[1] or 0
    targets = source_targets(totals, weights.withColumnRenamed(source, "source"), max_passes)

    parts = most_rows // ROWS_PER_BLOCK + 1
    # The caller's columns travel in one, so that their names cannot clash with those used here.
    shuffled = docs.select(
        F.struct(*kept).alias("mix_doc"), of_source, size,
        F.xxhash64(doc_id, text).alias("mix_order"), F.lit(1).alias("mix_one"),
    ).withColumn("mix_part", F.pmod("mix_order", F.lit(parts)))
    laid = running_totals(
        shuffled,
        "mix_source", "mix_part", [F.col("mix_order")],
        {"mix_start": "mix_size", "mix_row": "mix_one"},
    )
    t = targets.select(F.col("mix_source").alias("t_source"), "source_size", "target",
                       F.floor("target").alias("quota"))
    laid = laid.join(t, F.col("mix_source").eqNullSafe(F.col("t_source"))).drop("t_source")

    taken = (F.col("mix_size") > 0) & (F.col("quota") > F.col("mix_start"))
    passes = F.when(
        taken, F.sequence(F.lit(0), F.floor((F.col("quota") - F.col("mix_start") - 1) / F.col("source_size")))
    )
    first_block = F.floor(F.col("start") / block_words)
    pieces = (
        laid.withColumn("pass", F.explode_outer(passes))
        .withColumn("start", F.col("pass") * F.col("source_size") + F.col("mix_start"))
        .withColumn("end", F.least(F.col("start") + F.col("mix_size"), F.col("quota")))
        .withColumn(
            "block",
            F.explode_outer(F.sequence(first_block, F.floor((F.col("end") - 1) / block_words)))
            if cut else first_block,
        )
        .withColumn("first_word", F.greatest(F.col("start"), F.col("block") * block_words) - F.col("start"))
        .withColumn(
            "words",
            F.coalesce(
                (F.least(F.col("end"), (F.col("block") + 1) * block_words) if cut else F.col("end"))
                - F.col("start") - F.col("first_word"),
                F.lit(0),
            ),
        )
    )
    slots = -(-words // block_words)
    schedule = slot_schedule(spark, targets, slots)
    placed = pieces.join(
        schedule.withColumnRenamed("slot", "mix_slot"),
        F.col("mix_source").eqNullSafe(F.col("slot_source")) & (F.col("block") == F.col("rank")),
        "left",
    )
    slot = F.coalesce("mix_slot", F.col("block") + slots)
    return placed.select(
        *[F.col("mix_doc")[c].alias(c) for c in kept], "mix_source", "mix_row", "mix_size", "source_size", "target",
        slot.alias("slot"), "first_word", "words",
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mixture takes from each document, with its source's size and target."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    pieces = mix(docs, cyclic_weights(docs))
    return (
        pieces.groupBy("mix_source", "mix_row", "doc_id", "mix_size", "source_size", "target")
        .agg(F.sum("words").alias("taken"))
        .select("doc_id", F.col("mix_size").alias("size"), "source_size", "target", "taken")
    )
