"""Link documents whose sets of word shingles are nearly equal, exactly and without all pairs.

1. Hash values of a set are cut into so many ranges that two sets that link must agree in all
   tokens of at least one range. Sets that share no such signature with another are done. A
   passage common to many unrelated texts makes no candidates here, since each range also
   holds tokens of the rest of the text.
2. The tokens of the other sets are ordered from rare to frequent. Sets that link share one of
   their first tokens. Each set is compared with the most typical set that shares such a token,
   and the links found gather copies into groups.
3. Large groups are cut into parts of about ``GROUP_SETS`` sets, and a matrix of the parts'
   tokens is kept. A set that shares a first token with a part of another group is held
   against the union of its tokens; the part is opened, and its sets compared one by one, only
   if the overlap could be large enough.

So no link between different groups is missed, and copies are never expanded into all pairs.
Sets are compared by 64-bit hashes of their shingles.

A text without words (or null) has an empty set and is linked with nothing; a text with fewer
words than a shingle has one shingle. Repeated rows are linked; ids may be null or repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countersnap.llm.common import free_name, numbers, sent_if_small, table, written
from countersnap.operators.components import linked_components

GROUP_SETS = 64
# Counters by which tokens are ordered. Any order gives the same links; with more counters the
# order follows the frequencies more closely.
COUNTERS = 1 << 20
# Sizes of sets that share their ranges: each class reaches to 1.4 times its start.
CLASS_RATIO = 1.4
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words of a text, in lower case."""
    tokens = (text or b"").lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    if not len(h):
        return h
    words = min(words, len(h))
    runs = h[: len(h) - words + 1].copy()
    for ahead in range(1, words):
        runs = runs * _MULTIPLIER + h[ahead : len(h) - words + 1 + ahead]
    return np.unique(_mixed(runs))


def _class_starts(largest: int) -> list[int]:
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * CLASS_RATIO)))
    return starts


def signatures(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set, of which two linked sets have at least one in common.

    Two sets of sizes a and b that link differ in at most (100 - p)(a + b) / (100 + p) tokens.
    With more ranges than that, some range is equal in both. Ranges without tokens give no
    signature: sets with more of these than there are spare ranges also give their first
    tokens, enough for two linked sets to share one.
    """
    n, found = len(tokens), []
    starts = _class_starts(n)
    smallest = -(-percent * n // 100)
    for c, (low, high) in enumerate(zip(starts, starts[1:], strict=False)):
        if high <= smallest or low > n:
            continue
        top = high - 1
        differ = (100 - percent) * (top + 100 * top // percent) // (100 + percent)
        spare = 1 + top // 100
        ranges = differ + 1 + spare
        at = ((tokens >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(at, prepend=np.uint64(ranges)))
        sums = np.add.reduceat(_mixed(tokens), first)
        tag = at[first] * np.uint64(1 << 12) + np.uint64(2 * c)
        found.append(_mixed(sums + _mixed(tag + np.uint64(1))))
        if ranges - len(first) > spare:
            prefix = tokens[: n - smallest + 1]
            found.append(_mixed(prefix + _mixed(np.uint64([2 * c + 2]))))
    return np.concatenate(found) if found else tokens


def _sets(words: int, percent: int, signed: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, sizes, lists = [], [], []
            for text in batch.column(2).to_pylist():
                tokens = shingles(text, words)
                key = xxhash.xxh3_64_intdigest(tokens.tobytes()) if len(tokens) else None
                keys.append(key if key is None else key - (1 << 63))
                sizes.append(len(tokens))
                # Copies met again by this task add nothing new.
                lists.append(None if not signed or key is None or key in seen else signatures(tokens, percent).view(np.int64))
                if signed and key is not None:
                    seen.add(key)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(lists, pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "n", "key", "signatures"],
            )

    return read


def _tokens(words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [shingles(text, words).view(np.int64) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.int64()))], names=["key", "tokens"])

    return read


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        tokens = batch.column(0).flatten().to_numpy(zero_copy_only=False)
        counts += np.bincount(tokens & (COUNTERS - 1), minlength=COUNTERS)
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["counter", "n"])


def _first_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """The tokens of each set, from rare to frequent, of which linked sets share one: token,
    key, n (the set's size), at (the token's place) and typical (how frequent they are)."""
    found = sets.select("tokens").mapInArrow(_token_counts, "counter long, n long")
    counter, n = numbers(found.groupBy("counter").agg(F.sum("n").alias("n")))
    counts = np.zeros(COUNTERS, np.int32)
    counts[counter] = np.minimum(n, 2**31 - 1)
    sent = sets.sparkSession.sparkContext.broadcast(counts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, tokens in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = tokens.values.to_numpy(zero_copy_only=False)
                often = sent.value[tokens & (COUNTERS - 1)]
                n = len(tokens)
                first = np.lexsort((tokens, often))[: n + (-percent * n // 100) + 1]
                k = len(first)
                typical = int(often[first].sum() * 1000 // k)
                out.append((tokens[first], np.full(k, key), np.full(k, n), np.arange(k), np.full(k, typical)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)],
                                                 names=["token", "key", "n", "at", "typical"])

    return sets.select("key", "tokens").mapInArrow(read, "token long, key long, n long, at long, typical long")


def _linking(x: str, y: str, percent: int):
    common = F.size(F.array_intersect(x, y))
    return 100 * common >= percent * (F.size(x) + F.size(y) - common)


def _sizes_fit(x, y, percent: int):
    return (100 * x >= percent * y) & (100 * y >= percent * x)


def link_documents(
    docs: DataFrame, words: int = 4, percent: int = 85, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: doc_id, text_hash, n (distinct shingles), component, the smallest
    id of the documents that links lead to, itself included, and class, which tells groups of
    linked documents apart even where ids are null or repeat (null without words).

    Two documents link when ``percent`` per cent of the union of their shingles are common.
    Other columns of ``docs`` are ignored.
    """
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
        F.col(text).cast("binary").alias("text"),
    )
    # Signatures take more room than time: they are made again rather than stored.
    columns = "doc_id long, text_hash long, n long, key long, signatures array<long>"
    rows = written(texts.mapInArrow(_sets(words, percent, False), columns).drop("signatures"), "shingle-sets")
    signed = texts.mapInArrow(_sets(words, percent, True), columns)
    same = Window.partitionBy("signature")
    alike = (
        signed.where("signatures is not null").select(F.explode("signatures").alias("signature"), "key")
        .withColumns({"least": F.min("key").over(same), "most": F.max("key").over(same)})
        .where("least != most").select("key").distinct()
    )
    wanted = written(alike.join(rows.select("key", "text_hash"), "key").groupBy("key").agg(F.min("text_hash").alias("text_hash")), "alike")
    sets = written(
        texts.select("text_hash", "text").join(sent_if_small(wanted), "text_hash")
        .select("key", "text").mapInArrow(_tokens(words), "key long, tokens array<long>")
        .dropDuplicates(["key"]),
        "opened-sets",
    )

    same = Window.partitionBy("token")
    centre = F.struct("typical", "key")
    shared = written(
        _first_tokens(sets, percent).withColumns({"centre": F.max(centre).over(same)["key"], "sets": F.count("*").over(same)})
        .where("sets > 1").drop("sets", "typical"),
        "first-tokens",
    )
    best = Window.partitionBy("key").orderBy(F.col("times").desc(), "least")
    stars = (
        shared.where("key != centre").groupBy("key", F.col("centre").alias("least")).agg(F.count("*").alias("times"))
        .withColumn("nth", F.row_number().over(best)).where("nth = 1")
    )
    x = sets.select(F.col("key"), F.col("tokens").alias("x"))
    y = sets.select(F.col("key").alias("least"), F.col("tokens").alias("y"))
    links = written(
        stars.join(x, "key").join(y, "least").where(_linking("x", "y", percent))
        .select(F.col("key").alias("a"), F.col("least").alias("b")),
        "links",
    )
    links = links.unionByName(_between_groups(shared, sets, linked_components(links), percent))
    classes = linked_components(links)

    members = rows.select("doc_id", "text_hash", "n", "key").join(
        classes.withColumnRenamed("node", "key"), "key", "left"
    )
    members = members.withColumn("class", F.coalesce("component", "key")).drop("component")
    least_id = members.where("key is not null").groupBy("class").agg(F.min("doc_id").alias("component"))
    return members.join(least_id, "class", "left").select(
        "doc_id", "text_hash", "n", F.coalesce("component", "doc_id").alias("component"), "class"
    )


def _between_groups(shared: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between sets of different groups that share a signature."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    part = F.pmod(F.xxhash64("node"), F.floor((F.col("members") - 1) / GROUP_SETS) + 1)
    groups = groups.join(sizes, "component").select(F.col("node").alias("key"), "component", part.alias("part"))
    same = Window.partitionBy("token")
    open_ = shared.join(groups, "key", "left").select(
        "token", "key", "n", "at", F.coalesce("component", "key").alias("group"), F.coalesce("part", F.lit(0)).alias("part")
    )
    open_ = written(
        open_.withColumns({"low": F.min("group").over(same), "high": F.max("group").over(same)})
        .where("low != high").drop("low", "high"),
        "open-tokens",
    )
    parts = open_.groupBy("token", "group", "part").agg(
        F.min("n").alias("from_n"), F.max("n").alias("to_n"), F.max(F.col("n") - F.col("at")).alias("to_rest")
    ).withColumnsRenamed({"group": "to_group", "part": "to_part"})
    # From the first token that two sets share on, enough must be left for a link.
    rest = F.least(F.col("n") - F.col("at"), "to_rest")
    smallest = F.greatest("from_n", F.ceil(percent * F.col("n") / 100))
    pairs = written(
        open_.join(parts, "token").where("group > to_group")
        .where((100 * F.col("to_n") >= percent * F.col("n")) & (100 * F.col("n") >= percent * F.col("from_n")))
        .where((100 + percent) * rest >= percent * (F.col("n") + smallest))
        .select("key", "to_group", "to_part").distinct(),
        "set-group-pairs",
    )
    # Every set of a part, whichever signatures it has, and the union of their tokens.
    alone = sets.join(groups.select("key"), "key", "left_anti").select(
        "key", "tokens", F.col("key").alias("to_group"), F.lit(0).cast("long").alias("to_part")
    )
    members = sets.join(groups, "key").select(
        "key", "tokens", F.col("component").alias("to_group"), F.col("part").alias("to_part")
    ).unionByName(alone)
    members = members.join(pairs.select("to_group", "to_part").distinct(), ["to_group", "to_part"])
    unions = members.groupBy("to_group", "to_part").agg(
        F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("union")
    )
    query = sets.select("key", F.col("tokens").alias("x"))
    enough = 100 * F.size(F.array_intersect("x", "union")) >= percent * F.size("x")
    opened = pairs.join(query, "key").join(unions, ["to_group", "to_part"]).where(enough).drop("union")
    others = members.select("to_group", "to_part", F.col("key").alias("b"), F.col("tokens").alias("y"))
    return written(
        opened.join(others, ["to_group", "to_part"])
        .where(_sizes_fit(F.size("x"), F.size("y"), percent)).where(_linking("x", "y", percent))
        .select(F.col("key").alias("a"), "b"),
        "links",
    )


def drop_copies(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of linked ones.

    Of rows that repeat an id and its text, one stays. Documents without words all stay.
    """
    linked = link_documents(docs, words, percent, doc_id, text).where("n > 0")
    rows = linked.groupBy("doc_id", "text_hash").agg(F.min("class").alias("class"), F.count("*").alias("times"))
    order = Window.partitionBy("class").orderBy(F.col("doc_id").asc_nulls_last(), "text_hash")
    marked = rows.withColumn("nth", F.row_number().over(order)).where("nth > 1 or times > 1")
    id_, hash_, nth = (free_name(docs, name) for name in ("copy_id", "copy_text", "copy_nth"))
    marked = written(marked.select(F.col("doc_id").alias(id_), F.col("text_hash").alias(hash_), F.col("nth").alias(nth)), "copies")
    here = F.col(doc_id).cast("long").eqNullSafe(F.col(id_)) & (F.xxhash64(text) == F.col(hash_))
    single = docs.join(sent_if_small(marked), here, "left_anti")
    again = docs.join(sent_if_small(marked.where(F.col(nth) == 1)), here).drop(id_, nth)
    return single.unionByName(again.dropDuplicates([doc_id, hash_]).drop(hash_))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its set of shingles and the smallest id linked with it."""
    return link_documents(table(spark, folder, "documents")).select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("component").alias("component_id")
    )
